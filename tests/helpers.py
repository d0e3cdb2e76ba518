"""Row comparison between Spark results and expected-result SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from lotmark.sources.tables import SCHEMAS, table_path


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v))
    if v is None:
        return ("0", "")
    return (type(v).__name__, v)


def _sort_key(row):
    return tuple((k, str(x)) for k, x in row)


def duck_rows(root: str, sql: str, tables=None):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in (tables or SCHEMAS):
        con.execute(f"create view {name} as select * from read_parquet('{table_path(root, name)}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str, rel_tol: float = 1e-9):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = sorted(([_norm(v) for v in r] for r in s_rows), key=_sort_key)
    b = sorted(([_norm(v) for v in r] for r in d_rows), key=_sort_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for (ka, va), (kb, vb), col in zip(ra, rb, s_cols):
            if ka == "f" and kb in ("f", "n") and va != "nan":
                assert math.isclose(va, float(vb), rel_tol=rel_tol, abs_tol=1e-12), (col, ra, rb)
            else:
                assert (ka, va) == (kb, vb), (col, ra, rb)
