"""Container and web log pipelines: parse, label, index, search, retain, merge.

Container runtimes write one JSON object per line: ``log``, ``stream``,
``time`` (RFC 3339, nanoseconds) and ``attrs.tag`` =
``image_name|container_name|image_id|container_id``. Indexed events are
stored in one folder per daily partition name, so searches by name pattern
and time prune folders before reading them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.messages import is_json_object
from tidewater.functions.times import rfc3339_instant

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("log", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("attrs", T.StructType([T.StructField("tag", T.StringType())])),
    ]
)

# Four non-empty parts separated by literal pipes.
TAG_PARTS = r"^([^|]+)\|([^|]+)\|([^|]+)\|([^|]+)$"
TAG_NAMES = ["image_name", "container_name", "image_id", "container_id"]
INDEX_PREFIX = "logstash-"


def _parsed_lines(lines: DataFrame, column: str) -> DataFrame:
    return lines.withColumn("_j", F.from_json(column, LOG_LINE_SCHEMA)).withColumn("_ok", is_json_object(F.col(column)))


def parse_container_logs(lines: DataFrame, column: str = "line") -> DataFrame:
    """Accepted JSON lines as time, stream, message, tag parts and a label map."""
    j = _parsed_lines(lines, column).where("_ok")
    tag = F.col("_j.attrs.tag")
    four = tag.rlike(TAG_PARTS)
    parts = [F.when(four, F.regexp_extract(tag, TAG_PARTS, i + 1)).alias(n) for i, n in enumerate(TAG_NAMES)]
    out = j.select(
        "source_path",
        rfc3339_instant(F.col("_j.time")).alias("time"),
        F.col("_j.stream").alias("stream"),
        F.col("_j.log").alias("message"),
        tag.alias("tag"),
        *parts,
    )
    label_keys = ["tag", "stream", *TAG_NAMES]
    labels = F.map_filter(
        F.create_map(*[x for k in label_keys for x in (F.lit(k), F.col(k))]),
        lambda k, v: v.isNotNull(),
    )
    return out.withColumn("labels", labels)


def container_log_rejects(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines that are not one JSON object, kept as ``source_path, line``."""
    return _parsed_lines(lines, column).where(~F.col("_ok")).select("source_path", column)


EVENT_SCHEMA = "time timestamp, container_name string, stream string, message string, index string"


def index_events(logs: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """Events with a daily partition name ``<prefix>yyyy.MM.dd`` (UTC day)."""
    index = F.concat(F.lit(prefix), F.date_format("time", "yyyy.MM.dd"))
    return logs.where(F.col("time").isNotNull()).select(
        index.alias("index"), "time", "container_name", "stream", "message"
    )


def unindexable_events(logs: DataFrame) -> DataFrame:
    """Events without a readable time, which no daily partition can hold."""
    return logs.where(F.col("time").isNull())


def store_events(indexed: DataFrame, path: str, mode: str = "errorifexists", tasks: int | None = None) -> None:
    """Write indexed events to one folder per partition name.

    Without ``tasks`` there is no shuffle: each input task writes its rows
    sorted by partition name, one file per name it holds. With ``tasks`` the
    events are first range partitioned on (index, time) into that many
    balanced tasks, so a busy day is split across tasks, never put in one.
    """
    if tasks:
        indexed = indexed.repartitionByRange(tasks, "index", "time")
    else:
        indexed = indexed.sortWithinPartitions("index")
    indexed.write.mode(mode).partitionBy("index").parquet(path)


def read_events(spark, path: str) -> DataFrame:
    """Stored events with the column order of :func:`index_events`; an empty store has no rows."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path).select("index", "time", "container_name", "stream", "message")


def glob_to_like(pattern: str) -> str:
    """A ``*`` glob as a SQL LIKE pattern; everything else is literal."""
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace("*", "%")


def search_events(events: DataFrame, pattern: str = INDEX_PREFIX + "*",
                  start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Events whose partition name matches ``pattern`` and ``start <= time < end``.

    On a table stored by :func:`store_events` the name and the day in it are
    partition filters, so folders that cannot match are never read.
    """
    cond = F.col("index").like(glob_to_like(pattern))
    day = F.substring_index(F.col("index"), "-", -1)
    if start is not None:
        cond = cond & (F.col("time") >= F.lit(start)) & (day >= F.date_format(F.lit(start), "yyyy.MM.dd"))
    if end is not None:
        cond = cond & (F.col("time") < F.lit(end)) & (day <= F.date_format(F.lit(end), "yyyy.MM.dd"))
    return events.where(cond)


def partition_ages(events: DataFrame, now=None, max_age: str = "2 days",
                   prefix: str = INDEX_PREFIX) -> DataFrame:
    """Per stored partition: creation time (midnight of its date), events, expired.

    ``now`` defaults to the greatest stored event time. Nothing expired is an
    empty selection, not an error; :func:`store_kept_partitions` applies the result.
    """
    per = events.groupBy("index").agg(F.count(F.lit(1)).alias("events"), F.max("time").alias("_last"))
    created = F.to_timestamp(F.substring_index(F.col("index"), "-", -1), "yyyy.MM.dd")
    if now is None:
        now_col = per.agg(F.max("_last")).scalar()
    else:
        now_col = F.lit(now).cast("timestamp")
    out = per.withColumn("created", created).withColumn("_now", now_col)
    expired = F.col("index").startswith(prefix) & (
        F.col("created") < F.col("_now") - F.expr(f"INTERVAL {max_age}")
    )
    return out.select("index", "created", "events", F.coalesce(expired, F.lit(False)).alias("expired"))


def store_kept_partitions(events: DataFrame, path: str, now=None, max_age: str = "2 days",
                          prefix: str = INDEX_PREFIX) -> None:
    """Write the partitions that have not expired to a new store at ``path``.

    The old store is left as it is, for its owner to remove.
    """
    gone = partition_ages(events, now, max_age, prefix).where("expired").select("index")
    store_events(events.join(gone, "index", "left_anti"), path)


def merge_log_feeds(feeds: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Union log feeds, stamping each with its job label; duplicates kept.

    ``feeds`` maps a job label to ``(df, source_column, line_column)``.
    """
    parts = [
        df.select(F.lit(job).alias("job"), F.col(src).alias("source"), F.col(line).alias("line"))
        for job, (df, src, line) in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hourly_line_counts(logs: DataFrame) -> DataFrame:
    """Lines per container, output stream and UTC hour; lines without time left out."""
    return (
        logs.where(F.col("time").isNotNull())
        .groupBy("container_name", "stream", F.date_trunc("hour", "time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def image_service(image: str = "image_name") -> Column:
    """The service an image belongs to: its name after the last '/' and before the next ':'."""
    return F.substring_index(F.substring_index(image, "/", -1), ":", 1)


def error_log_patterns(logs: DataFrame) -> DataFrame:
    """Error lines per service and pattern: the message's first line with each number replaced by '#'.

    Lines without a service or a message form groups of their own. Lines are
    counted per container first, so distinct containers need no second pass.
    """
    pattern = F.regexp_replace(F.regexp_extract("message", r"^[^\r\n]*", 0), "[0-9]+", "#")
    seen = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    lines = logs.where("stream = 'stderr'").select(
        image_service().alias("service"), pattern.alias("pattern"), "container_name", F.col("time").alias("first_seen"), F.col("time").alias("last_seen"))
    per = lines.groupBy("service", "pattern", "container_name").agg(F.count("*").alias("lines"), *seen)
    return per.groupBy("service", "pattern").agg(F.sum("lines").alias("lines"), F.count("container_name").alias("containers"), *seen)
