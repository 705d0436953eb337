"""Sources and sinks round trips; sketch estimates within their error bounds."""

import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.functions.messages import encode_messages, fill_defaults
from tidewater.operators import sketches as S
from tidewater.operators.joins import apply_lookup
from tidewater.plans import posts as post_jobs
from tidewater.sources import delimited, documents, jdbc, lake
from tidewater.sources.topics import TOPIC_SCHEMA, land_topic, read_topic


def test_jdbc_append_is_not_idempotent(spark):
    df = spark.createDataFrame([("v1", 1.5), ("v2", None)], "vehicle_id string, latitude double")
    url = "jdbc:derby:memory:tidewater_test;create=true"
    jdbc.sink_jdbc(df, url, "reports", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                   string_type="VARCHAR(64)")
    jdbc.sink_jdbc(df, url, "reports", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = jdbc.read_jdbc(spark, url, "reports", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert back.count() == 4
    assert back.where(F.col("VEHICLE_ID") == "v1").count() == 2


def test_orc_table_replace_and_append(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, s string")
    lake.write_orc_table(df, "orc_t", path=os.path.join(scratch, "orc"), mode="replace")
    lake.write_orc_table(df, "orc_t", path=os.path.join(scratch, "orc"), mode="append")
    assert spark.table("orc_t").count() == 4
    lake.write_orc_table(df.limit(1), "orc_t", path=os.path.join(scratch, "orc2"), mode="replace")
    assert spark.table("orc_t").count() == 1
    lake.write_orc_table(df, "orc_managed", mode="replace")
    assert spark.table("orc_managed").count() == 2
    lake.drop_table(spark, "orc_managed")
    with pytest.raises(ValueError):
        lake.write_orc_table(df, "orc_t", mode="upsert")


def test_materialize_and_discard(spark):
    spark.range(5).createOrReplaceTempView("five")
    assert lake.materialize_query(spark, "SELECT id FROM five WHERE id > 1", "m5").count() == 3
    assert lake.materialize_query(spark, "SELECT id FROM five", "m5c", in_memory=True).count() == 5
    assert lake.sink_discard(spark.range(7)) == 7


def test_scan_delimited_with_header_and_null_marker(spark, scratch):
    p = os.path.join(scratch, "v.tsv")
    with open(p, "w") as fh:
        fh.write("time_received\tvehicle_id\tlatitude\n2014-08-01 10:00:00\tv1\t40.5\n2014-08-01 11:00:00\tv2\tnull\n")
    inferred = delimited.scan_delimited(spark, p, null_value="null")
    assert dict(inferred.dtypes)["latitude"] == "double"
    assert [r.latitude for r in inferred.orderBy("vehicle_id").collect()] == [40.5, None]


def test_documents_with_at_keys(spark):
    # Made-up exported documents, one of them cut short.
    docs = spark.createDataFrame([('{"@version": "1", "n": 5, "x": {"y": "z"}}',), ('{"@version": 2',), (None,)], "json string")
    out = documents.scan_documents(docs, {"version": "@version:string", "n": "n:bigint", "y": "x.y:string"}).collect()
    assert [(r.version, r.n, r.y) for r in out] == [("1", 5, "z"), (None, None, None), (None, None, None)]


def test_topic_files_round_trip_and_encode(spark, scratch):
    rows = [(b"k", b'{"a": 1}', "t", p, o, datetime(2022, 3, 10), 0) for p in range(2) for o in range(3)]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    land_topic(df, os.path.join(scratch, "topic"))
    back = read_topic(spark, os.path.join(scratch, "topic"), streaming=False)
    assert back.count() == 6
    enc = encode_messages(spark.createDataFrame([("1", None, None)], "id string, t timestamp, tags array<string>"), "id")
    assert enc.first().value == '{"id":"1"}'
    filled = encode_messages(fill_defaults(spark.createDataFrame([("1", None, None)], "id string, t timestamp, tags array<string>")), "id")
    assert filled.first().value == '{"id":"1","t":"","tags":[]}'


def test_lookup_gives_the_same_answer_by_broadcast_and_by_shuffle(spark):
    df = spark.range(2000).selectExpr("id % 300 AS k")
    lookup = spark.range(200).selectExpr("id AS k", "concat('v', id) AS v")
    joined = lambda: apply_lookup(df, lookup, "k", "v", "found", "none")
    small = sorted(map(tuple, joined().collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = joined()
        assert "BroadcastHashJoin" not in large._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, large.collect())) == small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert small[0] == (0, "v0") and small[-1] == (299, "none")


def test_hll_within_bound_and_mergeable(spark):
    df = spark.range(0, 20000).select(
        (F.col("id") % 24).alias("hour"), F.floor(F.col("id") % 24 / 12).alias("day"), (F.col("id") % 5003).cast("string").alias("u"))
    hourly = S.distinct_sketches(df, ["day", "hour"], "u")
    exact_h = {(r.day, r.hour): r.n for r in df.groupBy("day", "hour").agg(F.count_distinct("u").alias("n")).collect()}
    for r in S.estimate(hourly, "est").collect():
        n = exact_h[(r.day, r.hour)]
        assert abs(r.est - n) <= max(2, 0.05 * n)
    daily = S.estimate(S.merge_sketches(hourly, ["day"]), "est").collect()
    exact_d = {r.day: r.n for r in df.groupBy("day").agg(F.count_distinct("u").alias("n")).collect()}
    for r in daily:
        assert abs(r.est - exact_d[r.day]) <= 0.05 * exact_d[r.day]
    total = S.estimate(S.merge_sketches(hourly, []), "est").first().est
    assert abs(total - 5003) <= 0.05 * 5003


def test_quantile_ranks_within_tolerance(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("k"), ((F.col("id") * 7919) % 1000).cast("double").alias("v"))
    got = S.approx_quantiles(df, ["k"], "v").collect()
    for r in got:
        vals = sorted(x.v for x in df.where(F.col("k") == r.k).collect())
        n = len(vals)
        assert r.samples == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == est]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_hourly_sender_sketches_job_is_within_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = {r.window_start: r.approx_users for r in post_jobs.approx_hourly_distinct_senders(spark, folder).collect()}
    exact = {r.window_start: r.total_users for r in post_jobs.window_activity_totals(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(2, 0.05 * n)


def test_hashtag_reach_within_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = {r.hashtag: r.approx_senders for r in post_jobs.approx_hashtag_reach(spark, folder).collect()}
    posts = post_jobs.decoded_posts(spark, folder).select("senderUsername", F.explode("hashtags").alias("hashtag"))
    exact = {r.hashtag: r.n for r in posts.where("senderUsername IS NOT NULL").groupBy("hashtag")
             .agg(F.count_distinct("senderUsername").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(2, 0.05 * n)


def _assert_ranks(values_by_key, rows, key, count_col):
    for r in rows:
        vals = sorted(values_by_key[r[key]])
        n = len(vals)
        assert r[count_col] == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == est]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_table_quantile_jobs_within_rank_tolerance(spark, data_root):
    from tidewater.plans import metrics, weblog

    folder = os.path.join(data_root, "sf0.01")
    samples = spark.read.parquet(os.path.join(folder, "metric_samples.parquet"))
    by_series = {}
    for r in samples.where("value IS NOT NULL AND NOT isnan(value)").collect():
        by_series.setdefault(r.series, []).append(r.value)
    _assert_ranks(by_series, metrics.approx_metric_quantiles(spark, folder).collect(), "series", "samples")
    by_url = {}
    for r in weblog.parsed_log(spark, folder).collect():
        by_url.setdefault(r.url, []).append(r.visit_len)
    _assert_ranks(by_url, weblog.approx_visit_length_quantiles(spark, folder).collect(), "url", "visits")


def test_sql_across_lake_formats(spark, scratch):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    right = spark.createDataFrame([(1, 10.5), (3, 1.0)], "k int, x double")
    left.write.option("header", True).csv(os.path.join(scratch, "csv"))
    right.write.orc(os.path.join(scratch, "orc"))
    a = lake.scan_lake(spark, os.path.join(scratch, "csv"), "csv", header="true", inferSchema="true")
    b = lake.scan_lake(spark, os.path.join(scratch, "orc"), "orc")
    out = lake.sql_across_sources(spark, "SELECT a.k, a.v, b.x FROM {a} a LEFT JOIN {b} b ON a.k = b.k", a=a, b=b)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 10.5), (2, "b", None)]


def test_stored_hourly_sketches_merge_to_days_and_span(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    path = post_jobs.hourly_sender_sketches(spark, folder)
    local = post_jobs.ops.with_local_time(post_jobs.decoded_posts(spark, folder))
    exact_day = {r.day: r.n for r in local.groupBy(F.to_date("local_time").alias("day"))
                 .agg(F.count_distinct("senderUsername").alias("n")).collect()}
    for r in post_jobs.merged_distinct_senders(spark, path).collect():
        assert abs(r.approx_users - exact_day[r.day]) <= max(2, 0.05 * exact_day[r.day])
    total = post_jobs.merged_distinct_senders(spark, path, by_day=False).first().approx_users
    exact = local.agg(F.count_distinct("senderUsername")).first()[0]
    assert abs(total - exact) <= max(2, 0.05 * exact)
