"""Live job that publishes hashtags used more often in an hour than in the whole day before."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater import session
from tidewater.functions.messages import POST_SCHEMA, decode_messages
from tidewater.functions.times import TEHRAN
from tidewater.operators.posts import explode_tags, with_local_time
from tidewater.sources.topics import publish, read_topic

MORE_THAN = 2
DAY = 24
CHANGES = "hashtag string, hour bigint, count bigint, previous_day bigint, surging boolean, revision bigint"


def hourly_uses(posts: DataFrame, zone: str = TEHRAN) -> DataFrame:
    """(hashtag, hour, uses) of decoded posts; hours are local and counted from 1970.

    Equal rows of a task are added up before they leave it, so a tag that most
    posts carry sends few rows. The same pair can come from several tasks.
    """
    hour = F.floor(F.unix_seconds("local_time") / 3600)
    uses = explode_tags(with_local_time(posts, zone).select("local_time", "hashtags")).select("hashtag", hour.alias("hour"))

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.groupby(["hashtag", "hour"], as_index=False).size().rename(columns={"size": "uses"})

    return uses.where("hashtag IS NOT NULL").mapInPandas(add_up, "hashtag string, hour bigint, uses bigint")


def surge_changes(uses: DataFrame, more_than: int = MORE_THAN) -> DataFrame:
    """Every change of a tag's surges, from a stream of hourly uses.

    A surge is an hour with more than ``more_than`` uses and more than in the
    24 hours before. It is given again when its numbers change, and once with
    ``surging`` false when late posts undo it. ``revision`` grows per tag. The
    state holds a number per tag and hour with uses, so posts may be late by
    any time.
    """

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        hours, counts, surging, revision = state.get if state.exists else ([], [], [], 0)
        uses, shown = dict(zip(hours, counts, strict=True)), set(surging)
        touched = set()
        for frame in frames:
            for hour, n in frame.groupby("hour")["uses"].sum().items():
                uses[hour] = uses.get(hour, 0) + int(n)
                touched.update(range(hour, hour + DAY + 1))
        changes = []
        for hour in sorted(touched & uses.keys()):
            before = sum(uses.get(h, 0) for h in range(hour - DAY, hour))
            surges = uses[hour] > more_than and uses[hour] > before
            if surges or hour in shown:
                changes.append((key[0], hour, uses[hour], before, surges, revision + 1))
                (shown.add if surges else shown.discard)(hour)
        state.update((list(uses), list(uses.values()), sorted(shown), revision + 1))
        yield pd.DataFrame(changes, columns=["hashtag", "hour", "count", "previous_day", "surging", "revision"])

    return uses.groupBy("hashtag").applyInPandasWithState(
        update, CHANGES, "hours array<bigint>, counts array<bigint>, surging array<bigint>, revision bigint", "append",
        GroupStateTimeout.NoTimeout)


def surge_messages(changes: DataFrame) -> DataFrame:
    """Messages keyed by window and hashtag; a null value withdraws the surge."""
    start = F.timestamp_seconds(F.col("hour") * 3600)
    fields = F.struct(F.date_format(start, "yyyy-MM-dd HH:mm:ss").alias("window_start"), "hashtag", "count", "previous_day")
    key = F.to_json(F.struct(fields["window_start"].alias("window_start"), "hashtag"))
    return changes.select(key.alias("key"), F.when(F.col("surging"), F.to_json(fields)).alias("value"), "revision")


def surging_hashtags_stream(spark: SparkSession, checkpoint: str, source: str | dict, target: str | dict,
                            every: str | None = "5 seconds", max_files: int | None = None) -> StreamingQuery:
    """Start publishing surges from one topic to another; runs until stopped.

    ``source`` and ``target`` are Kafka options (with ``subscribe`` and
    ``topic``) or topic folders. Started again with the same checkpoint, the
    job goes on where it stopped: the state counts no post twice, and a message
    that Kafka gets twice replaces itself by its key. With ``every`` None it
    stops once it has read what is there.
    """
    session.prepare_streaming(spark)
    kafka = isinstance(source, dict)
    stream = read_topic(spark, None if kafka else source, kafka=source if kafka else None, max_files_per_trigger=max_files)
    messages = surge_messages(surge_changes(hourly_uses(decode_messages(stream, POST_SCHEMA))))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    if isinstance(target, dict):
        return publish(messages.drop("revision"), checkpoint=checkpoint, kafka=target, topic=target.get("topic"), trigger=trigger)
    return publish(messages, path=target, checkpoint=checkpoint, trigger=trigger)


def current_surges(spark: SparkSession, topic: str) -> DataFrame:
    """The surges that stand in a topic folder: the newest message of each key, unless it withdraws."""
    messages = spark.read.schema("key string, value string, revision bigint").parquet(topic)
    newest = messages.groupBy("key").agg(F.max_by("value", "revision").alias("value")).where("value IS NOT NULL")
    surge = F.from_json("value", "window_start string, hashtag string, count bigint, previous_day bigint")
    return newest.select(surge.alias("s")).select(F.col("s.window_start").cast("timestamp").alias("window_start"), "s.hashtag",
                                                  "s.count", "s.previous_day")
