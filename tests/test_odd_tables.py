"""Jobs without SQL checked against brute force on the tables with nulls and repeats."""

import os

import pytest
from tests.test_posts_logs_traces import brute_sessions
from tidewater.operators import traces as TR


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd folder")
    return path


def test_trace_sessions_on_odd_spans(spark, odd):
    df = spark.read.parquet(os.path.join(odd, "spans.parquet"))
    rows = [(r.trace_id, r.span_id, r.parent_span_id, r.service, r.ts) for r in df.collect()]
    got = {tuple(r) for r in TR.assemble_traces(df).collect()}
    assert got == brute_sessions(rows)
