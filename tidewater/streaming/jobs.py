"""Streaming jobs over topic folders, and replays of tables as topics.

Each job reads a topic (Kafka, or a folder of topic files), runs the same
operators the batch jobs use, and writes through a checkpointed sink, so a
stopped job resumes without losing or double-counting messages. The
``(spark, data_dir)`` functions replay a stored topic table in arrival
order and run the job over it to the end.

``topic_path`` is a topic folder or a dict of Kafka options. With ``every``,
such as "5 seconds", a job runs until it is stopped; without it, it reads what
is there and stops. ``max_files`` bounds the files of one micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import session
from tidewater.functions.messages import POST_SCHEMA, decode_messages
from tidewater.operators import posts as post_ops
from tidewater.plans.posts_sql import DECODED_POSTS_SQL
from tidewater.sources.tables import input_bytes, read_table
from tidewater.sources.topics import read_topic
from tidewater.streaming import progress as progress_mod
from tidewater.streaming.runner import run_stream
from tidewater.streaming.sinks import changelog_writer, latest_result_writer

LATENESS = "10 minutes"


REPLAY_FILE_BYTES = 2 * 1024 * 1024  # small, as one task reads a file and all cores should have an equal share


def files_per_slice(df: DataFrame, slices: int) -> int:
    """How many files each slice of a replayed table has; a stream that takes so many at once gets a slice per micro-batch."""
    return max(1, -(-input_bytes(df) // (slices * REPLAY_FILE_BYTES)))


def time_slices(df: DataFrame, time: str, slices: int) -> Iterator[DataFrame]:
    """The rows in up to ``slices`` parts, one after the other in ``time``.

    Bounds are approximate quantiles (``slices`` numbers reach the driver).
    Every part has rows, dealt evenly over its files, so all cores share in
    writing and reading it.
    """
    files = files_per_slice(df, slices)
    first, *bounds = df.select(F.unix_micros(time).alias("_t")).approxQuantile("_t", [i / slices for i in range(slices)], 0.001) or [None]
    edges = [None, *[F.timestamp_micros(F.lit(int(b))) for b in sorted(set(bounds) - {first})], None]
    for low, high in pairwise(edges):
        part = df if low is None else df.where(F.col(time) >= low)
        part = part if high is None else part.where(F.col(time) < high)
        yield part.repartition(files).sortWithinPartitions(time)


def replay_topic(messages: DataFrame, path: str, slices: int = 8, time: str = "timestamp",
                 first_slice: int = 0) -> list[str]:
    """Land topic records as ``slices`` arrival-ordered folders, one write per slice.

    Slices are written one after another so file modification order follows
    arrival order, as on a live topic. The files of one slice have no order
    among them, so a stream should take :func:`files_per_slice` at once.
    """
    written = []
    for i, part in enumerate(time_slices(messages, time, slices)):
        written.append(f"{path}/slice={first_slice + i:05d}")
        part.write.mode("overwrite").parquet(written[-1])
    return written


REPLAY_SLICES = 4


def _replayed(spark: SparkSession, data_dir: str, table: str, name: str) -> tuple[str, str, int]:
    """Replay a stored topic table; returns (topic folder, run folder, files per slice)."""
    session.prepare_streaming(spark)
    run = session.run_dir(spark, name)
    topic = f"{run}/topic"
    messages = read_table(spark, data_dir, table)
    replay_topic(messages, topic, slices=REPLAY_SLICES)
    return topic, run, files_per_slice(messages, REPLAY_SLICES)


def hourly_activity_stream(spark: SparkSession, topic_path: str | dict, changelog: str, checkpoint: str,
                           lateness: str = LATENESS, every: str | None = None, max_files: int | None = None):
    """Posts per sender per local hour in update mode, every update in a changelog.

    Running it again with the same checkpoint continues from the saved offsets and state.
    """
    stream = read_topic(spark, topic_path, max_files_per_trigger=max_files)
    activity = post_ops.hourly_sender_activity(decode_messages(stream, POST_SCHEMA), watermark=lateness)
    return run_stream(activity, every, mode="update", checkpoint=checkpoint, foreach_batch=changelog_writer(changelog))


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch progress of the hourly sender-activity stream over the post topic."""
    topic, run, files = _replayed(spark, data_dir, "post_messages", "stream_progress")
    with progress_mod.ProgressLog(spark) as log:
        query = hourly_activity_stream(spark, topic, f"{run}/changelog", f"{run}/checkpoint", max_files=files)
        return progress_mod.stream_progress(log, query)


def trending_stream(spark: SparkSession, topic_path: str | dict, checkpoint: str, out: str,
                    mode: str = "append", lateness: str = LATENESS, every: str | None = None, max_files: int | None = None):
    """Trending hashtags with a watermark on local event time.

    ``append`` emits each window once, after the watermark passes its end;
    ``update`` emits changed counts each batch; posts later than the
    watermark are dropped in both. ``complete`` re-emits the whole result
    and keeps all state. Complete results land as whole tables per batch.
    """
    stream = read_topic(spark, topic_path, max_files_per_trigger=max_files)
    trends = post_ops.trending_hashtags(decode_messages(stream, POST_SCHEMA), watermark=lateness)
    if mode == "complete":
        return run_complete(trends, out, checkpoint, every)
    return run_append(trends, out, checkpoint, mode, every)


def trending_hashtags_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending hashtags emitted once per final window, late posts dropped."""
    topic, run, files = _replayed(spark, data_dir, "post_messages", "trending_append")
    trending_stream(spark, topic, f"{run}/checkpoint", f"{run}/out", mode="append", max_files=files)
    return spark.read.parquet(f"{run}/out")


def surging_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags used more often in one hour than in the whole day before, published live and read back."""
    from tidewater.streaming import surges
    from tidewater.streaming.runner import drain

    topic, run, _ = _replayed(spark, data_dir, "post_messages", "surging_hashtags")
    drain(surges.surging_hashtags_stream(spark, f"{run}/checkpoint", topic, f"{run}/surges", every=None))
    return surges.current_surges(spark, f"{run}/surges")


SURGING_HASHTAGS_SQL = DECODED_POSTS_SQL + """
, uses AS (
  SELECT date_trunc('hour', local_time) AS hour, unnest(hashtags) AS hashtag FROM timed WHERE local_time IS NOT NULL
),
hourly AS (SELECT hour, hashtag, count(*) AS n FROM uses WHERE hashtag IS NOT NULL GROUP BY 1, 2),
compared AS (
  SELECT h.hour AS window_start, h.hashtag, h.n AS count, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS previous_day
  FROM hourly h LEFT JOIN hourly p ON p.hashtag = h.hashtag AND p.hour >= h.hour - INTERVAL 24 HOUR AND p.hour < h.hour
  GROUP BY 1, 2, 3
)
SELECT * FROM compared WHERE count > 2 AND count > previous_day
"""


def run_complete(df: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Run a complete-mode aggregate; each batch's full result lands under ``out``."""
    return run_stream(df, every, mode="complete", checkpoint=checkpoint, foreach_batch=latest_result_writer(out))


def run_append(df: DataFrame, out: str, checkpoint: str, mode: str = "append", every: str | None = None):
    """Run an append-mode query into a Parquet sink.

    In ``update`` mode every emitted row goes to a changelog under ``out``
    with its batch id (see :func:`tidewater.streaming.sinks.changelog_writer`).
    """
    if mode == "update":
        return run_stream(df, every, mode="update", checkpoint=checkpoint, foreach_batch=changelog_writer(out))
    return run_stream(df, every, mode=mode, checkpoint=checkpoint, sink="parquet", path=out)


def hashtag_counts_stream(spark: SparkSession, topic_path: str | dict, out: str, checkpoint: str,
                          every: str | None = None, max_files: int | None = None):
    """Running uses per tag from the earliest offset, whole sorted result per batch."""
    stream = read_topic(spark, topic_path, max_files_per_trigger=max_files)
    counts = post_ops.hashtag_counts(decode_messages(stream, POST_SCHEMA))
    return run_complete(counts, out, checkpoint, every)


def yearly_user_activity_stream(spark: SparkSession, topic_path: str | dict, out: str, checkpoint: str,
                                year: str = post_ops.PERSIAN_YEAR, every: str | None = None, max_files: int | None = None):
    """Posts per sender in a Jalali year, SQL over a named view of the stream."""
    stream = read_topic(spark, topic_path, max_files_per_trigger=max_files)
    report = post_ops.yearly_user_activity(decode_messages(stream, POST_SCHEMA), year)
    return run_complete(report, out, checkpoint, every)


def prepare_posts_stream(spark: SparkSession, topic_path: str | dict, out: str, checkpoint: str,
                         every: str | None = None, max_files: int | None = None):
    """Typed posts appended to a Parquet sink, undecodable messages to ``out``_rejects."""
    from tidewater.functions.messages import message_rejects

    stream = read_topic(spark, topic_path, max_files_per_trigger=max_files)
    q1 = run_append(post_ops.prepare_posts(decode_messages(stream, POST_SCHEMA)), out, checkpoint, every=every)
    q2 = run_append(message_rejects(stream, POST_SCHEMA), out + "_rejects", checkpoint + "_rejects", every=every)
    return q1, q2


def tag_posts_stream(spark: SparkSession, raw_topic: str, tagged_topic: str | dict, checkpoint: str,
                     every: str | None = None, max_files: int | None = None):
    """Topic to topic: cleansed raw posts in, tagged posts out, keyed by post id.

    ``tagged_topic`` is a topic folder, or Kafka options that include ``topic``.
    """
    from pyspark.sql import types as T

    from tidewater.operators.feeds import tag_posts
    from tidewater.sources.topics import publish

    schema = T.StructType([
        T.StructField("page_id", T.LongType()), T.StructField("item_index", T.IntegerType()),
        T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    ])
    raw = read_topic(spark, raw_topic, max_files_per_trigger=max_files, schema=schema)
    from tidewater.streaming.runner import drain

    trigger = {"processingTime": every} if every else {"availableNow": True}
    if isinstance(tagged_topic, dict):
        query = publish(tag_posts(raw), checkpoint=checkpoint, kafka=tagged_topic, topic=tagged_topic["topic"], trigger=trigger)
    else:
        query = publish(tag_posts(raw), path=tagged_topic, checkpoint=checkpoint, trigger=trigger)
    return query if every else drain(query)


def replay_by_time(df: DataFrame, path: str, time: str, slices: int = REPLAY_SLICES) -> None:
    """Land any table as ``slices`` time-ordered writes into ``path``, one write per slice."""
    for part in time_slices(df, time, slices):
        part.write.mode("append").parquet(path)


def notification_times_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert notifications from the alert table replayed as a stream in start-time order.

    Each group's ticks are decided as the watermark passes them, so the
    output holds the notifications up to the final watermark.
    """
    from tidewater.streaming.alerts import notification_stream

    session.prepare_streaming(spark)
    run = session.run_dir(spark, "notification_stream")
    alerts = read_table(spark, data_dir, "alerts")
    replay_by_time(alerts, f"{run}/alerts", "starts_at")
    stream = spark.readStream.schema(alerts.schema).option("maxFilesPerTrigger", files_per_slice(alerts, REPLAY_SLICES)).parquet(f"{run}/alerts")
    run_append(notification_stream(stream), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def deduplicated_trending_stream(spark: SparkSession, topic_path: str | dict, out: str, checkpoint: str,
                                 within: str = "1 hour", every: str | None = None, max_files: int | None = None):
    """Trending tags counting each post id once, complete result per batch.

    One watermark, on local event time with delay ``within``, serves both
    stateful steps: copies of a post id are dropped while the watermark is
    within ``within`` of the post, after which the id's state is evicted, so
    de-duplication state stays bounded on an endless topic; the windows use
    the same watermark.
    """
    stream = decode_messages(read_topic(spark, topic_path, max_files_per_trigger=max_files), POST_SCHEMA)
    local = post_ops.with_local_time(stream).withWatermark("local_time", within)
    firsts = local.dropDuplicatesWithinWatermark(["id"])
    return run_complete(post_ops.windowed_tag_counts(firsts), out, checkpoint, every)
