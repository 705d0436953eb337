"""Messages, profiles, log lines and pages that are not exactly one JSON object. All values are made up for the test."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.functions.messages import POST_SCHEMA, decode_messages, message_rejects
from tidewater.operators import feeds, logs
from tidewater.plans import posts
from tidewater.streaming import progress
from tidewater.streaming.runner import run_available

GOOD = ['{"id":"1"}', ' {"id":2} ', "{}", '{"id":"3","hashtags":"text"}', '{"id":"4","hashtags":{"a":1},"content":"c"}']
BAD = ["", " ", None, '{"id":1} xyz', '{"id":1}{"id":2}', '{"id":1},{"id":2}', "{'id':1}", '{"id":1}]', '{"id":1}}',
       '{"id":1}][{"id":2}', "[1]", "3", "null", '{"id":', '{"id":NaN}']


def messages(spark, values):
    rows = [(None if v is None else v.encode(), "t", 0, i, datetime(2022, 3, 7)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")


def test_posts(spark):
    got = decode_messages(messages(spark, GOOD + BAD)).orderBy("offset").collect()
    assert [(r.offset, r.id) for r in got] == [(0, "1"), (1, "2"), (2, None), (3, "3"), (4, "4")]
    assert got[4].content == "c" and got[3].hashtags is None
    assert {r.offset for r in message_rejects(messages(spark, GOOD + BAD)).collect()} == set(range(5, 20))


def test_each_value_is_parsed_a_fixed_number_of_times(spark):
    decoded = decode_messages(messages(spark, GOOD)).select("id", "content", "sendTime", "type", F.upper("id"))
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= 8
    assert len(POST_SCHEMA) == 8


def test_log_lines(spark):
    lines = spark.createDataFrame([("p", v) for v in GOOD + BAD], "source_path string, line string")
    assert logs.parse_container_logs(lines).count() == len(GOOD)
    assert logs.container_log_rejects(lines).count() == len(BAD)


def test_pages(spark):
    bodies = ['{"items":[{"id":1,"content":"x","image":[]}]}', "", None, '{"items":[]} x']
    pages = spark.createDataFrame([(i, datetime(2022, 3, 7), "posts", 200, b) for i, b in enumerate(bodies)],
                                  "page_id long, fetched_at timestamp, source string, status int, body string")
    assert feeds.page_items(pages).count() == 1
    assert {r.page_id for r in feeds.page_rejects(pages).collect()} == {1, 2, 3}
    assert json.loads(feeds.cleanse_posts(pages).first().value)["raw-data"]["image"] == []


def test_progress_keeps_every_batch(spark, scratch):
    spark.range(0, 4, 1, 4).write.parquet(f"{scratch}/in")
    key = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(key, "2")
    try:
        with progress.ProgressLog(spark) as log:
            stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
            query = run_available(stream, checkpoint=f"{scratch}/ckpt", path=f"{scratch}/out")
            got = progress.stream_progress(log, query).orderBy("batch_id").collect()
    finally:
        spark.conf.unset(key)
    assert [r.batch_id for r in got][:4] == [0, 1, 2, 3] and sum(r.input_rows for r in got) == 4


def test_time_range_prunes_days(spark, scratch):
    events = spark.createDataFrame([(datetime(2022, 3, d, 5), "c", "s", "m") for d in range(1, 9)],
                                   "time timestamp, container_name string, stream string, message string")
    logs.store_events(logs.index_events(events), f"{scratch}/store")
    found = logs.search_events(logs.read_events(spark, f"{scratch}/store"), start=datetime(2022, 3, 3), end=datetime(2022, 3, 5))
    assert found.count() == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "substring_index(index" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    logs.store_events(logs.index_events(events.limit(0)), f"{scratch}/empty")
    assert logs.read_events(spark, f"{scratch}/empty").count() == 0


def test_orc_table_grows_on_append(spark, data_root):
    once = posts.prepared_posts_orc_table(spark, f"{data_root}/sf0.001").count()
    assert posts.prepared_posts_orc_table(spark, f"{data_root}/sf0.001", mode="append").count() == 2 * once > 0
