import collections

import pyarrow.parquet as pq
import pytest

from lotmark.functions.columns import BASE64_PATTERN
from lotmark.operators import ingest
from lotmark.sources.tables import Tables, table_path
from tests.conftest import data_root


def raw_rows(root):
    return pq.read_table(table_path(root, "topic_records")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return f"{data_root()}/{request.param}"


@pytest.mark.parametrize("job", [ingest.quarantine_report, ingest.accepted_events, ingest.ingest_summary])
def test_records_are_decoded_once(spark, sf001, job):
    plan = job(Tables(spark, sf001).topic_records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(BASE64_PATTERN) == 1
