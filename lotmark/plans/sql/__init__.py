"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is one query over the input tables registered as
views under their table names.  The test suite runs it next to the Spark job
of the same name and compares the rows.  Money is handled as integers scaled
by 10^9, because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from importlib import resources


# First line of a query that reads the results of others.
OVER = "-- Over: "


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _sources(name: str) -> list[str]:
    """Queries that ``name`` reads, each after those that it reads itself."""
    first = _text(name).splitlines()[0]
    direct = first.removeprefix(OVER).split(", ") if first.startswith(OVER) else []
    return list(dict.fromkeys(found for source in direct for found in (*_sources(source), source)))


def load(name: str) -> str:
    """Text of the expected-result query ``name``, with the queries that it reads in front."""
    sources = _sources(name)
    if not sources:
        return _text(name)
    views = ",\n".join(f"{source} as materialized (\n{_text(source)})" for source in sources)
    return f"with {views}\nselect * from (\n{_text(name)})"


def available() -> list[str]:
    """Names of all expected-result queries."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
