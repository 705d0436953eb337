"""Physical plans: pruned scans, native expressions, bounded broadcasts and top-n."""

import os

import pytest

from tidewater.plans import logs, posts, text, traces, weblog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def full_plan(df):
    # Adaptive plans show their final form only after running.
    df.write.format("noop").mode("overwrite").save()
    return plan_of(df)


def test_post_scan_reads_only_the_value(spark, sf001):
    plan = plan_of(posts.trending_hashtags(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in plan or "struct<value:binary>" in plan
    assert "partial_count" in plan


def test_top_pages_is_a_bounded_top_n(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(weblog.top_pages(spark, sf001))


def test_top_senders_has_no_second_pass(spark, sf001):
    plan = plan_of(posts.top_senders_latest_hour(spark, sf001))
    assert "TakeOrderedAndProject" in plan and "Subquery" not in plan


def test_small_lookup_is_broadcast_once_its_size_is_known(spark, sf001):
    from tidewater.operators.records import borough_areas

    recs = spark.read.parquet(os.path.join(sf001, "crime_records.parquet"))
    lookup = spark.createDataFrame([("Ashvale", "North")], "borough string, area string")
    mapped = borough_areas(recs, lookup)
    assert len(mapped.collect()) == recs.count()
    assert "BroadcastHashJoin" in full_plan(mapped).split("Initial Plan")[0]


def test_search_prunes_partitions(spark, sf001):
    plan = plan_of(logs.search_container_logs(spark, sf001, "logstash-2022.03.07*"))
    assert "PartitionFilters: [isnotnull(index" in plan


def test_trace_sessions_spread_hot_traces(spark, sf001):
    plan = full_plan(traces.assemble_traces(spark, sf001))
    assert "hashpartitioning(trace_id" in plan and "date_trunc" in plan


PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
