"""Streams equal batch answers, survive restarts and treat late rows per output mode."""

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import rows_of
from tidewater.functions.messages import POST_SCHEMA, decode_messages
from tidewater.operators import posts as post_ops
from tidewater.operators import records as rec_ops
from tidewater.operators import traces as trace_ops
from tidewater.operators import wordcount
from tidewater.sources.topics import TOPIC_SCHEMA, read_topic
from tidewater.streaming import jobs, sinks
from tidewater.streaming import records as rec_streams
from tidewater.streaming.runner import run_available

TEHRAN = timedelta(hours=3, minutes=30)


def post_message(i, local, sender="u1", tags=("a",), offset=None):
    """A made-up post message whose Tehran wall-clock send time is ``local``."""
    sent = local - TEHRAN
    value = {
        "id": str(i), "content": "x", "sendTime": sent.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "sendTimePersian": "1400/12/19 10:00", "senderName": "n", "senderUsername": sender,
        "type": "twit", "hashtags": list(tags),
    }
    return (str(i).encode(), json.dumps(value).encode(), "posts", 0, offset if offset is not None else i,
            sent + timedelta(seconds=5), 0)


def land(spark, rows, folder):
    """Append rows to a topic folder as one new file."""
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def hourly(spark, topic, mode, out, ckpt):
    stream = read_topic(spark, topic, max_files_per_trigger=1)
    act = post_ops.hourly_sender_activity(decode_messages(stream, POST_SCHEMA), watermark="10 minutes")
    if mode == "complete":
        return jobs.run_complete(act, out, ckpt)
    return jobs.run_append(act, out, ckpt, mode)


@pytest.mark.parametrize("mode,expected", [
    ("complete", {(10, 4), (13, 2)}),
    ("update", {(10, 2), (10, 3), (13, 1), (13, 2)}),
    ("append", {(10, 3)}),
])
def test_late_rows_per_output_mode(spark, scratch, mode, expected):
    day = datetime(2022, 3, 10)
    batches = [[10 * 60 + 5, 10 * 60 + 6], [10 * 60 + 7], [13 * 60], [13 * 60 + 1], [10 * 60 + 8]]
    topic = os.path.join(scratch, "topic")
    i = 0
    for b in batches:
        rows = []
        for minute in b:
            rows.append(post_message(i, day + timedelta(minutes=minute)))
            i += 1
        land(spark, rows, topic)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    hourly(spark, topic, mode, out, ckpt)
    if mode == "complete":
        df = sinks.read_latest_result(spark, out)
    else:
        df = spark.read.parquet(out)
    got = {(r.window_start.hour, r["count"]) for r in df.collect()}
    assert got == expected


def test_changelog_latest_versions_equal_batch(spark, scratch, data_root):
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "post_messages.parquet"))
    topic = os.path.join(scratch, "topic")
    jobs.replay_topic(messages, topic, slices=4)
    changelog = os.path.join(scratch, "changelog")
    jobs.hourly_activity_stream(spark, topic, changelog, os.path.join(scratch, "ckpt"), max_files=1)
    log = sinks.read_changelog(spark, changelog)
    assert log.select("batch_id").distinct().count() > 1
    latest = post_ops.latest_versions(log, ["window_start", "window_end", "senderUsername"])
    batch = post_ops.hourly_sender_activity(decode_messages(messages, POST_SCHEMA))
    assert rows_of(latest.select(*batch.columns)) == rows_of(batch)
    # Summing versions would over-count; the report must use the latest only.
    report = post_ops.top_senders_latest_window(latest)
    assert rows_of(report) == rows_of(post_ops.top_senders_latest_window(batch))


def test_changelog_replayed_batch_replaces_its_rows(spark, scratch):
    path = os.path.join(scratch, "log")
    write = sinks.changelog_writer(path)
    df = spark.createDataFrame([("a", 1)], ["k", "v"])
    write(df, 0)
    write(df, 1)
    write(df, 1)
    assert spark.read.parquet(path).count() == 2


def test_trending_stream_restart_equals_batch(spark, scratch, data_root):
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "post_messages.parquet"))
    cut = messages.agg(F.expr("percentile_approx(unix_micros(timestamp), 0.5)")).first()[0]
    topic, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "out", "ckpt"))
    jobs.replay_topic(messages.where(F.unix_micros("timestamp") < cut), topic, slices=2)
    jobs.trending_stream(spark, topic, ckpt, out, mode="complete")
    jobs.replay_topic(messages.where(F.unix_micros("timestamp") >= cut), topic, slices=2, first_slice=10)
    jobs.trending_stream(spark, topic, ckpt, out, mode="complete")
    final = sinks.read_latest_result(spark, out)
    batch = post_ops.trending_hashtags(decode_messages(messages, POST_SCHEMA))
    assert rows_of(final) == rows_of(batch)


def test_hashtag_counts_stream_sorted_and_complete(spark, scratch, data_root):
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "post_messages.parquet"))
    topic, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "out", "ckpt"))
    jobs.replay_topic(messages, topic, slices=3)
    jobs.hashtag_counts_stream(spark, topic, out, ckpt)
    final = sinks.read_latest_result(spark, out)
    batch = post_ops.hashtag_counts(decode_messages(messages, POST_SCHEMA))
    assert rows_of(final) == rows_of(batch)


def test_yearly_activity_sql_over_stream_view(spark, scratch, data_root):
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "post_messages.parquet"))
    topic, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "out", "ckpt"))
    jobs.replay_topic(messages, topic, slices=2)
    jobs.yearly_user_activity_stream(spark, topic, out, ckpt)
    batch = post_ops.yearly_user_activity(decode_messages(messages, POST_SCHEMA))
    assert rows_of(sinks.read_latest_result(spark, out)) == rows_of(batch)


def test_prepare_posts_stream_resumes_without_duplicates(spark, scratch):
    topic, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "out", "ckpt"))
    day = datetime(2022, 3, 10, 10)
    land(spark, [post_message(1, day), post_message(2, day)], topic)
    # Made-up broken message: truncated JSON.
    land(spark, [(b"3", b'{"id": "3", "cont', "posts", 0, 3, day, 0)], topic)
    jobs.prepare_posts_stream(spark, topic, out, ckpt)
    land(spark, [post_message(4, day)], topic)
    jobs.prepare_posts_stream(spark, topic, out, ckpt)
    ids = sorted(r.id for r in spark.read.parquet(out).collect())
    assert ids == ["1", "2", "4"]
    assert [r.offset for r in spark.read.parquet(out + "_rejects").collect()] == [3]


def test_tag_posts_topic_to_topic_resumes(spark, scratch, data_root):
    from tidewater.operators.feeds import cleanse_posts, tag_posts

    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_pages.parquet"))
    raw = cleanse_posts(pages)
    raw_topic, tagged, ckpt = (os.path.join(scratch, n) for n in ("raw", "tagged", "ckpt"))
    first = raw.where("page_id % 2 = 0")
    first.coalesce(1).write.mode("append").parquet(raw_topic)
    jobs.tag_posts_stream(spark, raw_topic, tagged, ckpt)
    raw.where("page_id % 2 = 1").coalesce(1).write.mode("append").parquet(raw_topic)
    jobs.tag_posts_stream(spark, raw_topic, tagged, ckpt)
    got = spark.read.parquet(tagged).select("page_id", "item_index", "key", "value")
    assert rows_of(got) == rows_of(tag_posts(raw))


def crime_rows(spark, scratch, data_root):
    records = spark.read.parquet(os.path.join(data_root, "sf0.001", "crime_records.parquet"))
    drop = os.path.join(scratch, "drop")
    cols = ["lsoa_code", "borough", "major_category", "minor_category", "value", "year", "month"]
    files = [r.src_file for r in records.select("src_file").distinct().orderBy("src_file").collect()]
    for f in files[:4]:
        (records.where(F.col("src_file") == f).orderBy("line_no").select(*cols)
         .coalesce(1).write.mode("append")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(drop))
    return records.where(F.col("src_file").isin(files[:4])), drop


def test_crime_streams_equal_batch(spark, scratch, data_root):
    records, drop = crime_rows(spark, scratch, data_root)
    out = os.path.join(scratch, "append")
    rec_streams.crime_append(spark, drop, out, os.path.join(scratch, "c1"))
    batch_rows = rec_ops.crime_stream_rows(records)
    # CSV has no null marker: empty text reads back as null, like a missing field.
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in batch_rows.columns]
    assert rows_of(spark.read.parquet(out)) == rows_of(batch_rows.select(*norm))
    counts = os.path.join(scratch, "counts")
    rec_streams.crime_counts(spark, drop, counts, os.path.join(scratch, "c2"))
    assert rows_of(sinks.read_latest_result(spark, counts)) == rows_of(
        rec_ops.count_by_key(spark.read.parquet(out), "borough"))
    year = os.path.join(scratch, "year")
    rec_streams.crime_sum_for_year(spark, drop, year, os.path.join(scratch, "c3"), "2014")
    assert rows_of(sinks.read_latest_result(spark, year)) == rows_of(rec_ops.sum_for_year(records, "2014"))
    hours = os.path.join(scratch, "hours")
    rec_streams.crime_arrival_hour_sums(spark, drop, hours, os.path.join(scratch, "c4"))
    h = sinks.read_latest_result(spark, hours).collect()
    assert len(h) >= 1 and all(0 <= r.hour <= 23 for r in h)


def test_running_word_count_stream(spark, scratch):
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    # Made-up text lines: double spaces, tabs, an empty line, mixed case.
    chunks = ["a b  c\nWord word\n", "\n\tx a\n", "a"]
    for i, c in enumerate(chunks):
        with open(os.path.join(folder, f"part-{i}.txt"), "w") as fh:
            fh.write(c)
    out = os.path.join(scratch, "out")
    rec_streams.running_word_count(spark, folder, out, os.path.join(scratch, "ckpt"))
    got = {(r.word, r["count"]) for r in sinks.read_latest_result(spark, out).collect()}
    assert got == {("a", 3), ("b", 1), ("", 2), ("c", 1), ("Word", 1), ("word", 1), ("\tx", 1)}
    docs = spark.createDataFrame([("".join(chunks),)], ["text"])
    assert {(r.word, r["count"]) for r in wordcount.running_word_count(wordcount.lines_of(docs)).collect()} == got


def test_trace_sessions_stream_emit_closed_sessions_once(spark, scratch, data_root):
    spans = spark.read.parquet(os.path.join(data_root, "sf0.001", "spans.parquet"))
    folder = os.path.join(scratch, "spans")
    cut = spans.agg(F.expr("percentile_approx(unix_micros(ts), 0.5)")).first()[0]
    spans.where(F.unix_micros("ts") < cut).coalesce(1).write.mode("append").parquet(folder)
    spans.where(F.unix_micros("ts") >= cut).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(spans.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out = os.path.join(scratch, "out")
    sessions = trace_ops.assemble_traces(stream, watermark="10 seconds")
    run_available(sessions, mode="append", checkpoint=os.path.join(scratch, "ckpt"), sink="parquet", path=out)
    emitted = spark.read.parquet(out)
    batch = trace_ops.assemble_traces(spans)
    got = rows_of(emitted.select("trace_id", "trace_start", "trace_end", "spans", "root_spans"))
    want = rows_of(batch.select("trace_id", "trace_start", "trace_end", "spans", "root_spans"))
    assert got and all(n == 1 for n in got.values())
    assert not (got - want)


def test_dedupe_stream_keeps_first_delivery(spark, scratch):
    topic = os.path.join(scratch, "topic")
    day = datetime(2022, 3, 10, 10)
    land(spark, [post_message(1, day, offset=0), post_message(2, day, offset=1)], topic)
    land(spark, [post_message(1, day, offset=2)], topic)
    stream = decode_messages(read_topic(spark, topic, max_files_per_trigger=1), POST_SCHEMA)
    out = os.path.join(scratch, "out")
    jobs.run_append(post_ops.dedupe_posts(stream, within="1 hour"), out, os.path.join(scratch, "ckpt"))
    got = sorted((r.id, r.offset) for r in spark.read.parquet(out).collect())
    assert got == [("1", 0), ("2", 1)]


def test_enrich_transactions_stream_static_join(spark, scratch):
    folder = os.path.join(scratch, "tx")
    os.makedirs(folder)
    # Made-up transaction files; customer 0 and 9 are unknown.
    files = ["CustomerID,Transaction_Amount,Transaction_Rating\n1,100,5\n0,10,1\n",
             "CustomerID,Transaction_Amount,Transaction_Rating\n2,50,\n9,5,5\n1,7,3\n"]
    for i, body in enumerate(files):
        with open(os.path.join(folder, f"x{i}.csv"), "w") as fh:
            fh.write(body)
    schema = T.StructType([T.StructField("CustomerID", T.LongType()),
                           T.StructField("Transaction_Amount", T.IntegerType()),
                           T.StructField("Transaction_Rating", T.IntegerType())])
    customers = spark.createDataFrame([(1, "  Male", 30), (2, "Female", None)], "CustomerID long, Gender string, Age int")
    out, summary = os.path.join(scratch, "out"), os.path.join(scratch, "summary")
    rec_streams.enrich_transactions(spark, folder, schema, customers, out, os.path.join(scratch, "ckpt"), summary)
    got = sorted((r.CustomerID, r.Transaction_Amount, r.Gender) for r in spark.read.parquet(out).collect())
    assert got == [(1, 7, "  Male"), (1, 100, "  Male"), (2, 50, "Female")]
    s = {r.gender: (r.transactions, r.total_amount, r.avg_rating) for r in sinks.read_latest_result(spark, summary).collect()}
    assert s == {"Male": (2, 107, 4.0), "Female": (1, 50, None)}


def test_repeated_second_stage_report(spark, scratch, data_root):
    from tidewater.streaming.reports import repeat_report, top_senders_report

    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "post_messages.parquet"))
    topic, changelog = os.path.join(scratch, "topic"), os.path.join(scratch, "changelog")
    jobs.replay_topic(messages, topic, slices=2)
    jobs.hourly_activity_stream(spark, topic, changelog, os.path.join(scratch, "ckpt"))
    out = os.path.join(scratch, "reports")
    assert repeat_report(spark, top_senders_report(changelog), out, every_s=0.1, runs=2) == 2
    batch = post_ops.top_senders_latest_window(post_ops.hourly_sender_activity(decode_messages(messages, POST_SCHEMA)))
    assert rows_of(spark.read.parquet(out + "/run=000001")) == rows_of(batch)


def test_deduplicated_trending_stream(spark, scratch, data_root):
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "post_messages.parquet"))
    topic, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "out", "ckpt"))
    jobs.replay_topic(messages, topic, slices=2)
    jobs.deduplicated_trending_stream(spark, topic, out, ckpt, within="7 days")
    batch = post_ops.trending_hashtags(post_ops.dedupe_posts(decode_messages(messages, POST_SCHEMA)))
    assert rows_of(sinks.read_latest_result(spark, out)) == rows_of(batch)


def test_crime_append_with_console_preview(spark, scratch, data_root, capfd):
    records, drop = crime_rows(spark, scratch, data_root)
    out = os.path.join(scratch, "append")
    rec_streams.crime_append(spark, drop, out, os.path.join(scratch, "ck"), console=True)
    assert spark.read.parquet(out).count() == records.count()


def test_metric_retention_split(spark):
    from tidewater.operators.metrics import split_by_age

    t = datetime(2022, 3, 10, 12)
    df = spark.createDataFrame([("a", t), ("a", t - timedelta(hours=201))], "series string, ts timestamp")
    kept, expired = split_by_age(df, "ts")
    assert kept.count() == 1 and expired.count() == 1
    kept, expired = split_by_age(df, "ts", max_age="300 hours")
    assert kept.count() == 2 and expired.count() == 0


def test_changelog_stream_resumes_after_stop(spark, scratch, data_root):
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "post_messages.parquet"))
    cut = messages.agg(F.expr("percentile_approx(unix_micros(timestamp), 0.5)")).first()[0]
    topic, changelog, ckpt = (os.path.join(scratch, n) for n in ("topic", "changelog", "ckpt"))
    jobs.replay_topic(messages.where(F.unix_micros("timestamp") < cut), topic, slices=2)
    jobs.hourly_activity_stream(spark, topic, changelog, ckpt)
    jobs.replay_topic(messages.where(F.unix_micros("timestamp") >= cut), topic, slices=2, first_slice=10)
    jobs.hourly_activity_stream(spark, topic, changelog, ckpt)
    latest = post_ops.latest_versions(sinks.read_changelog(spark, changelog),
                                      ["window_start", "window_end", "senderUsername"])
    batch = post_ops.hourly_sender_activity(decode_messages(messages, POST_SCHEMA))
    assert rows_of(latest.select(*batch.columns)) == rows_of(batch)


def test_memory_table_sink(spark, scratch):
    topic = os.path.join(scratch, "topic")
    land(spark, [post_message(1, datetime(2022, 3, 10, 10), tags=("a", "a"))], topic)
    stream = decode_messages(read_topic(spark, topic), POST_SCHEMA)
    q = sinks.sink_memory(post_ops.hashtag_counts(stream), "tag_counts_mem")
    q.processAllAvailable()
    q.stop()
    assert [(r.hashtag, r["count"]) for r in spark.sql("SELECT * FROM tag_counts_mem").collect()] == [("a", 2)]


def test_hashtag_counts_stream_resumes(spark, scratch, data_root):
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "post_messages.parquet"))
    cut = messages.agg(F.expr("percentile_approx(unix_micros(timestamp), 0.5)")).first()[0]
    topic, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "out", "ckpt"))
    jobs.replay_topic(messages.where(F.unix_micros("timestamp") < cut), topic, slices=2)
    jobs.hashtag_counts_stream(spark, topic, out, ckpt)
    jobs.replay_topic(messages.where(F.unix_micros("timestamp") >= cut), topic, slices=2, first_slice=10)
    jobs.hashtag_counts_stream(spark, topic, out, ckpt)
    batch = post_ops.hashtag_counts(decode_messages(messages, POST_SCHEMA))
    assert rows_of(sinks.read_latest_result(spark, out)) == rows_of(batch)


def test_job_runs_until_stopped(spark, scratch):
    topic, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    land(spark, [post_message(1, datetime(2022, 3, 10, 10))], topic)
    query = jobs.hashtag_counts_stream(spark, topic, out, os.path.join(scratch, "ckpt"), every="1 second")
    try:
        query.processAllAvailable()
        land(spark, [post_message(2, datetime(2022, 3, 10, 11))], topic)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert [(r.hashtag, r["count"]) for r in sinks.read_latest_result(spark, out).collect()] == [("a", 2)]


def test_hashtag_counts_batches_arrive_sorted(spark, scratch, data_root):
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "post_messages.parquet"))
    topic = os.path.join(scratch, "topic")
    jobs.replay_topic(messages, topic, slices=2)
    seen = []

    def capture(batch, batch_id):
        seen.append([r["count"] for r in batch.collect()])

    stream = decode_messages(read_topic(spark, topic, max_files_per_trigger=1), POST_SCHEMA)
    run_available(post_ops.hashtag_counts(stream), mode="complete", checkpoint=os.path.join(scratch, "ckpt"),
                  foreach_batch=capture)
    assert len(seen) >= 2
    assert all(counts == sorted(counts, reverse=True) for counts in seen)


def test_crime_sliding_sums_stream_counts_each_record_twice(spark, scratch, data_root):
    records, drop = crime_rows(spark, scratch, data_root)
    out = os.path.join(scratch, "sliding")
    rec_streams.crime_sliding_sums(spark, drop, out, os.path.join(scratch, "ck"))
    windows = sinks.read_latest_result(spark, out).collect()
    assert all((w.window_end - w.window_start) == timedelta(minutes=10) for w in windows)
    assert all(w.window_start.minute % 5 == 0 and w.window_start.second == 0 for w in windows)
    valid = rec_ops.with_valid_count(records).agg(F.sum("count")).first()[0]
    assert sum(w.convictions or 0 for w in windows) == 2 * valid


def test_trending_update_mode_never_exceeds_batch(spark, scratch, data_root):
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "post_messages.parquet"))
    topic, out, ckpt = (os.path.join(scratch, n) for n in ("topic", "out", "ckpt"))
    jobs.replay_topic(messages, topic, slices=3)
    jobs.trending_stream(spark, topic, ckpt, out, mode="update")
    log = sinks.read_changelog(spark, out)
    latest = post_ops.latest_versions(log, ["window_start", "window_end", "hashtag"]).collect()
    batch = {(r.window_start, r.hashtag): r["count"]
             for r in post_ops.trending_hashtags(decode_messages(messages, POST_SCHEMA)).collect()}
    assert latest
    for r in latest:
        assert r["count"] > 2
        assert r["count"] <= batch[(r.window_start, r.hashtag)]


def test_replay_reads_a_whole_slice_per_micro_batch(spark, scratch, monkeypatch):
    day = datetime(2022, 3, 10)
    land(spark, [post_message(i, day + timedelta(minutes=i)) for i in range(400)], os.path.join(scratch, "post_messages.parquet"))
    monkeypatch.setattr(jobs, "REPLAY_FILE_BYTES", 1000)  # several files per slice
    batches = [r.input_rows for r in jobs.stream_progress(spark, scratch).where("input_rows > 0").collect()]
    assert len(batches) == 4 and sum(batches) == 400 and max(batches) < 110


def test_a_small_topic_is_replayed_in_files_for_several_cores(spark, monkeypatch):
    monkeypatch.setattr(jobs, "input_bytes", lambda df: 64 * 1024 * 1024)
    assert jobs.files_per_slice(spark.range(1), 4) >= 8
