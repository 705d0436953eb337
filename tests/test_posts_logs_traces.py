"""Post, container-log, trace and metric operators on small made-up rows."""

import json
import math
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidewater.functions.messages import POST_SCHEMA, decode_messages, message_rejects
from tidewater.operators import logs as L
from tidewater.operators import metrics as M
from tidewater.operators import posts as P
from tidewater.operators import traces as TR
from tidewater.sources.topics import TOPIC_SCHEMA


def msg(offset, value, ts=datetime(2022, 3, 10, 6, 0)):
    return (b"k", value if value is None or isinstance(value, bytes) else value.encode(), "t", 0, offset, ts, 0)


def post(i, sent, tags, sender="s", persian="1400/12/19 13:30", **extra):
    body = {"id": str(i), "content": "c", "sendTime": sent, "sendTimePersian": persian,
            "senderName": "n", "senderUsername": sender, "type": "twit", "hashtags": tags, **extra}
    return json.dumps(body)


def messages(spark, values):
    return spark.createDataFrame([msg(i, v) for i, v in enumerate(values)], TOPIC_SCHEMA)


def test_decode_and_rejects_partition_the_topic(spark):
    # Made-up messages: a truncated one, an array, a null, invalid UTF-8 and an unknown field.
    values = [post(1, "2022-03-10T10:00:00Z", ["a"]), '{"id": "2", "cont', "[1, 2]", None, b'{"id": "\xff"}',
              post(3, "2022-03-10T10:00:00Z", None, extra_field=1), '{}']
    df = messages(spark, values)
    good = decode_messages(df, POST_SCHEMA)
    bad = message_rejects(df, POST_SCHEMA)
    assert sorted(r.offset for r in good.collect()) == [0, 5, 6]
    assert sorted(r.offset for r in bad.collect()) == [1, 2, 3, 4]
    assert [r.value for r in bad.where("offset = 4").collect()] == ['{"id": "�"}']


def test_trending_windows_local_time_and_threshold(spark):
    # 10:10Z is 13:40 in Tehran (+03:30): windows [13:00,14:00) and [13:30,14:30).
    values = [post(i, "2022-03-10T10:10:00Z", ["hot", "hot"] if i < 2 else ["hot"]) for i in range(3)]
    values += [post(9, "2022-03-10T10:10:00Z", ["cold", "cold"]), post(10, "2022-03-10T10:10:00.5Z", ["hot"] * 9)]
    got = sorted((r.window_start, r.window_end, r.hashtag, r["count"])
                 for r in P.trending_hashtags(decode_messages(messages(spark, values))).collect())
    assert got == [
        (datetime(2022, 3, 10, 13, 0), datetime(2022, 3, 10, 14, 0), "hot", 5),
        (datetime(2022, 3, 10, 13, 30), datetime(2022, 3, 10, 14, 30), "hot", 5),
    ]


def test_trending_after_clock_change(spark):
    # From 2022-03-22 Tehran is +04:30.
    values = [post(i, "2022-03-23T10:10:00Z", ["t"]) for i in range(3)]
    got = {r.window_start for r in P.trending_hashtags(decode_messages(messages(spark, values))).collect()}
    assert got == {datetime(2022, 3, 23, 14, 0), datetime(2022, 3, 23, 14, 30)}


def test_hashtag_counts_null_elements_and_case(spark):
    values = [post(1, "x", ["A", "a", None]), post(2, "x", None), post(3, "x", []), post(4, "x", ["a"])]
    got = {r.hashtag: r["count"] for r in P.hashtag_counts(decode_messages(messages(spark, values))).collect()}
    assert got == {"A": 1, "a": 2, None: 1}


def test_dedupe_keeps_earliest_delivery(spark):
    t = datetime(2022, 3, 10, 6, 0)
    rows = [(b"1", post(1, "x", ["a"]).encode(), "t", 1, 5, t, 0),
            (b"1", post(1, "x", ["a"]).encode(), "t", 0, 9, t, 0),
            (b"1", post(1, "x", ["a"]).encode(), "t", 0, 2, t + timedelta(seconds=1), 0),
            (b"2", '{"content": "no id"}'.encode(), "t", 0, 3, t, 0)]
    df = decode_messages(spark.createDataFrame(rows, TOPIC_SCHEMA))
    got = sorted(((r.id or ""), r.partition, r.offset) for r in P.dedupe_posts(df).collect())
    assert got == [("", 0, 3), ("1", 0, 9)]


def test_top_senders_ties_and_nulls(spark):
    values = [post(i, "2022-03-10T10:10:00Z", [], sender=s) for i, s in enumerate(["b", "a", "b", "a", None, None, "c"])]
    values.append(post(99, "2022-03-09T10:10:00Z", [], sender="old"))
    act = P.hourly_sender_activity(decode_messages(messages(spark, values)))
    got = [(r.senderUsername, r["count"]) for r in P.top_senders_latest_window(act, 3).collect()]
    assert got == [("a", 2), ("b", 2), (None, 2)]


def test_jalali_check_flags_wrong_labels(spark):
    values = [post(1, "2022-03-21T06:00:00Z", [], persian="1401/01/01 09:30"),
              post(2, "2022-03-21T06:00:00Z", [], persian="1401/01/01 10:30"),
              post(3, "2022-03-22T06:00:00Z", [], persian="1401/01/02 10:30"),
              post(4, "2022-03-22T06:00:00Z", [], persian=None)]
    got = [(r.id, r.expected) for r in P.jalali_send_time_check(decode_messages(messages(spark, values))).collect()]
    assert got == [("2", "1401/01/01 09:30")]


# Made-up container log lines: offsets, nanoseconds, no attrs, three-part tags, non-JSON.
LOG_LINES = [
    '{"log": "hello\\n", "stream": "stdout", "attrs": {"tag": "reg/app:1|app-1|sha256:1|c1"}, "time": "2022-03-07T00:00:01.123456789Z"}',
    '{"log": "x", "stream": "stderr", "attrs": {"tag": "a|b|c"}, "time": "2022-03-07T03:30:00+03:30"}',
    '{"log": "y", "stream": "stdout", "time": "2022-03-08T00:00:00Z"}',
    '{"log": "z", "stream": "stdout", "attrs": {"tag": "a||c|d"}, "time": "not a time"}',
    '{"log": "trunc',
    "plain text",
]


def test_parse_container_logs(spark):
    df = spark.createDataFrame([("p", line) for line in LOG_LINES], "source_path string, line string")
    rows = L.parse_container_logs(df).collect()
    assert len(rows) == 4 and L.container_log_rejects(df).count() == 2
    first = rows[0]
    assert first.time == datetime(2022, 3, 7, 0, 0, 1, 123456) and first.message == "hello\n"
    assert (first.image_name, first.container_name, first.image_id, first.container_id) == ("reg/app:1", "app-1", "sha256:1", "c1")
    assert first.labels == {"tag": "reg/app:1|app-1|sha256:1|c1", "stream": "stdout", "image_name": "reg/app:1",
                            "container_name": "app-1", "image_id": "sha256:1", "container_id": "c1"}
    assert rows[1].time == datetime(2022, 3, 7, 0, 0) and rows[1].image_name is None
    assert rows[2].tag is None and rows[2].labels == {"stream": "stdout"}
    assert rows[3].time is None and rows[3].image_name is None


def test_index_search_prunes_partitions_and_retention(spark, scratch):
    df = spark.createDataFrame([("p", line) for line in LOG_LINES], "source_path string, line string")
    logs = L.parse_container_logs(df)
    path = os.path.join(scratch, "idx")
    L.store_events(L.index_events(logs), path)
    assert sorted(p for p in os.listdir(path) if p.startswith("index=")) == [
        "index=logstash-2022.03.07", "index=logstash-2022.03.08"]
    events = L.read_events(spark, path)
    hit = L.search_events(events, "logstash-2022.03.08*")
    plan = hit._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(index" in plan
    assert [r.message for r in hit.collect()] == ["y"]
    ranged = L.search_events(events, "logstash-*", start=datetime(2022, 3, 7, 0, 0, 1), end=datetime(2022, 3, 8))
    assert sorted(r.message for r in ranged.collect()) == ["hello\n"]
    assert L.search_events(events, "LOGSTASH-*").count() == 0
    ages = {r["index"]: (r.events, r.expired) for r in L.partition_ages(events, now=datetime(2022, 3, 10)).collect()}
    assert ages == {"logstash-2022.03.07": (2, True), "logstash-2022.03.08": (1, False)}
    L.store_kept_partitions(events, path + "-kept", now=datetime(2022, 3, 10))
    assert [r["index"] for r in L.read_events(spark, path + "-kept").collect()] == ["logstash-2022.03.08"]


def test_kept_traces_and_samples_are_stored_anew(spark, scratch):
    rows = [("old", datetime(2022, 3, 1)), ("new", datetime(2022, 3, 20))]
    TR.store_kept_traces(spark.createDataFrame(rows, "trace_id string, ts timestamp"), scratch + "/traces")
    M.store_kept_samples(spark.createDataFrame(rows, "series string, ts timestamp"), scratch + "/samples")
    assert [r.trace_id for r in spark.read.parquet(scratch + "/traces").collect()] == ["new"]
    assert [r.series for r in spark.read.parquet(scratch + "/samples").collect()] == ["new"]


def test_compacted_files_of_wide_rows_keep_the_limit(spark, scratch):
    wide = F.concat(*[F.sha2(F.concat("id", F.lit(i)).cast("string"), 512) for i in range(12)])
    spark.range(4000).select(F.lit(datetime(2022, 3, 1)).alias("ts"), wide.alias("v")).write.parquet(scratch + "/in")
    TR.compact_partitions(TR.with_hour(spark.read.parquet(scratch + "/in")), scratch + "/out", target_bytes=1_000_000)
    sizes = [os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(scratch + "/out") for f in fs if f.endswith(".parquet")]
    assert max(sizes) <= 1_000_000
    assert spark.read.parquet(scratch + "/out").count() == 4000


def test_glob_to_like_escapes():
    assert L.glob_to_like("logstash-*") == "logstash-%"
    assert L.glob_to_like("a_b%*") == "a\\_b\\%%"


def test_sessions_gap_exactly_idle_stays(spark):
    t = datetime(2022, 3, 10, 12, 0, 0)
    rows = [("t1", "s1", None, "a", t), ("t1", "s2", "s1", "b", t + timedelta(seconds=10)),
            ("t1", "s2", "s1", "b", t + timedelta(seconds=10)),
            ("t1", "s3", "s1", None, t + timedelta(seconds=20, microseconds=1)),
            ("t2", "s1", None, "a", t)]
    df = spark.createDataFrame(rows, "trace_id string, span_id string, parent_span_id string, service string, ts timestamp")
    got = sorted((r.trace_id, r.trace_start, r.trace_end, r.spans, r.services, r.root_spans)
                 for r in TR.assemble_traces(df).collect())
    assert got == [
        ("t1", t, t + timedelta(seconds=20), 2, 2, 1),
        ("t1", t + timedelta(seconds=20, microseconds=1), t + timedelta(seconds=30, microseconds=1), 1, 0, 0),
        ("t2", t, t + timedelta(seconds=10), 1, 1, 1),
    ]


def test_compaction_keeps_rows_and_bounds_files(spark, scratch):
    t = datetime(2022, 3, 10, 12, 0, 0)
    rows = [(f"t{i % 7}", f"s{i}", t + timedelta(minutes=i)) for i in range(300)]
    df = TR.with_hour(spark.createDataFrame(rows, "trace_id string, span_id string, ts timestamp"))
    path = os.path.join(scratch, "c")
    TR.compact_partitions(df, path, "hour", target_bytes=2000, bytes_per_row=100)
    hours = sorted(p for p in os.listdir(path) if p.startswith("hour="))
    assert len(hours) == 5
    for h in hours:
        files = [f for f in os.listdir(os.path.join(path, h)) if f.endswith(".parquet")]
        assert files and all(".zstd." in f for f in files)
    back = spark.read.parquet(path)
    assert back.count() == 300 and back.groupBy("hour").count().count() == 5
    per_file = back.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 20


def test_sample_metrics_last_value_wins(spark):
    t = datetime(2022, 3, 10, 12, 0, 0)
    rows = [("s", t, 1.0), ("s", t + timedelta(seconds=14), float("nan")), ("s", t + timedelta(seconds=15), None),
            ("s", t + timedelta(seconds=15), None), ("s", t + timedelta(seconds=16), 3.0)]
    df = spark.createDataFrame(rows, "series string, ts timestamp, value double")
    got = sorted((r.interval_start, r.value, r.samples) for r in M.sample_metrics(df).collect())
    assert math.isnan(got[0][1]) and got[0][2] == 2
    assert got[1] == (t + timedelta(seconds=15), 3.0, 3)


def test_retention_splits(spark):
    t = datetime(2022, 3, 10, 12, 0, 0)
    rows = [("a", t), ("a", t - timedelta(hours=200)), ("a", t - timedelta(hours=200, seconds=1)), ("b", t)]
    df = spark.createDataFrame(rows, "series string, ts timestamp").withColumn("value", F.lit(1.0))
    got = {r.series: (r.kept, r.expired) for r in M.metric_ages(df).collect()}
    assert got == {"a": (2, 1), "b": (1, 0)}
    spans = spark.createDataFrame([("x", t), ("y", t - timedelta(hours=2))], "trace_id string, ts timestamp")
    assert {r.trace_id: r.expired for r in TR.trace_ages(spans).collect()} == {"x": False, "y": True}
    assert [r.trace_id for r in TR.expired_traces(spans).collect()] == ["y"]
    assert [r.trace_id for r in TR.kept_traces(spans).collect()] == ["x"]


def brute_sessions(rows, idle=10):
    """Sessions per trace by walking sorted spans; copies counted once."""
    seen, by_trace = set(), {}
    for trace, span, parent, service, ts in rows:
        if (trace, span) in seen:
            continue
        seen.add((trace, span))
        by_trace.setdefault(trace, []).append((ts, span, parent, service))
    out = set()
    for trace, items in by_trace.items():
        items.sort()
        cur = []
        for item in items:
            if cur and (item[0] - max(x[0] for x in cur)).total_seconds() > idle:
                out.add(_summary(trace, cur, idle))
                cur = []
            cur.append(item)
        out.add(_summary(trace, cur, idle))
    return out


def _summary(trace, cur, idle):
    last = max(x[0] for x in cur)
    return (trace, min(x[0] for x in cur), last + timedelta(seconds=idle), len(cur),
            len({x[3] for x in cur if x[3] is not None}), sum(1 for x in cur if x[2] is None))


def test_sessions_across_hour_edges_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    base = datetime(2022, 3, 10, 12, 59, 0)
    rows = []
    for trace in ("a", "b", "c"):
        t = base
        for i in range(200):
            t = t + timedelta(seconds=rnd.choice([0, 1, 5, 10, 10, 11, 30, 0.5]))
            row = (trace, f"s{i}", None if i % 17 == 0 else "p", rnd.choice(["x", "y", None]), t)
            rows.append(row)
            if i % 23 == 0:
                rows.append(row)
    edge = datetime(2022, 3, 10, 13, 0, 0)
    for i, sec in enumerate([-5, 3, 12, 40]):
        rows.append(("d", f"e{i}", None, "z", edge + timedelta(seconds=sec)))
    df = spark.createDataFrame(rows, "trace_id string, span_id string, parent_span_id string, service string, ts timestamp")
    got = {tuple(r) for r in TR.assemble_traces(df).collect()}
    assert got == brute_sessions(rows)
    assert ("d", edge - timedelta(seconds=5), edge + timedelta(seconds=22), 3, 1, 3) in got


def test_counter_increase_handles_resets_and_edges(spark):
    t = datetime(2022, 3, 10, 12, 0, 0)
    s = timedelta(seconds=1)
    # Made-up counter: rises, resets to 2, rises again across a five-minute edge; a copy and a NaN.
    rows = [("c", t, 10.0), ("c", t + 15 * s, 14.0), ("c", t + 30 * s, 2.0), ("c", t + 30 * s, 2.0),
            ("c", t + 45 * s, float("nan")), ("c", t + 299 * s, 5.0), ("c", t + 301 * s, 9.0), ("d", t, 1.0)]
    df = spark.createDataFrame(rows, "series string, ts timestamp, value double")
    got = sorted((r.series, r.interval_start, r.increase, r.samples) for r in M.counter_increase(df).collect())
    assert got == [("c", t, 4.0 + 2.0 + 3.0, 4), ("c", t + 300 * s, 4.0, 1), ("d", t, 0.0, 1)]


def test_span_duration_quantiles_counts_unique_spans(spark):
    t = datetime(2022, 3, 10, 12)
    rows = [("t", f"s{i}", "svc", "GET", t, i) for i in range(1, 101)] + [("t", "s1", "svc", "GET", t, 1)]
    df = spark.createDataFrame(rows, "trace_id string, span_id string, service string, operation string, ts timestamp, duration_us long")
    r = TR.span_duration_quantiles(df).first()
    assert (r.service, r.operation, r.spans, r.p50, r.p90, r.p99) == ("svc", "GET", 100, 50, 90, 99)
