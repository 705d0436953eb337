"""Tagged social posts: typing, windows, trends, activity reports.

Input is the decoded post topic (see :func:`tidewater.functions.messages.
decode_messages`). Every operator here is built from native expressions and
aggregates, so it runs unchanged on a streaming DataFrame; windowed
aggregates pre-aggregate map-side, which keeps a hot sender or a Zipf-heavy
tag from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.jalali import split_jalali
from tidewater.functions.times import TEHRAN, utc_instant, wall_clock

PERSIAN_YEAR = "1400"


def prepare_posts(posts: DataFrame, zone: str = TEHRAN) -> DataFrame:
    """Typed post table: event time, local wall clock and Jalali date parts.

    ``timestamp`` is ``sendTime`` read as a UTC instant (exact
    ``yyyy-MM-ddTHH:mm:ssZ`` form, else null); ``persian_timestamp`` is that
    instant on the ``zone`` wall clock; ``persianYear/Month/Day`` are cut from
    ``sendTimePersian`` as given.
    """
    ts = utc_instant(F.col("sendTime"))
    year, month, day = split_jalali(F.col("sendTimePersian"))
    return posts.select(
        "id", "content", "sendTime", "sendTimePersian", "senderName",
        "senderUsername", "type", "hashtags",
        ts.alias("timestamp"),
        wall_clock(ts, zone).alias("persian_timestamp"),
        year.alias("persianYear"), month.alias("persianMonth"), day.alias("persianDay"),
    )


def with_local_time(posts: DataFrame, zone: str = TEHRAN, column: str = "local_time") -> DataFrame:
    """Posts with a valid ``sendTime``, plus its ``zone`` wall-clock time."""
    ts = utc_instant(F.col("sendTime"))
    return posts.withColumn(column, wall_clock(ts, zone)).where(F.col(column).isNotNull())


def filter_nonempty(df: DataFrame, column: str = "content") -> DataFrame:
    """Rows whose ``column`` is present and not the empty string (whitespace counts)."""
    return df.where(F.col(column).isNotNull() & (F.length(column) > 0))


def latest_window(df: DataFrame, column: str = "window_start") -> DataFrame:
    """Rows whose ``column`` equals the table's maximum (an uncorrelated scalar subquery)."""
    return df.where(F.col(column) == df.agg(F.max(column)).scalar())


def leaderboard(counts: DataFrame, order: list[str], n: int | None = None) -> DataFrame:
    """Sort a running aggregate by ``order`` columns, all descending; top ``n`` if given.

    On a stream this is allowed only after an aggregation in complete mode.
    """
    out = counts.orderBy(*[F.col(c).desc() for c in order])
    return out.limit(n) if n else out


def explode_tags(posts: DataFrame, column: str = "hashtags", into: str = "hashtag") -> DataFrame:
    """One row per array element; null and empty arrays give no row."""
    return posts.withColumn(into, F.explode(column))


def _window_cols(win: Column) -> list[Column]:
    return [win.start.alias("window_start"), win.end.alias("window_end")]


def trending_hashtags(posts: DataFrame, size: str = "1 hour", slide: str = "30 minutes",
                      more_than: int = 2, zone: str = TEHRAN,
                      watermark: str | None = None) -> DataFrame:
    """Tag uses per sliding local-time window, keeping counts above ``more_than``.

    Windows start at every local ``slide`` boundary of the ``zone`` wall
    clock, so a post lies in ``size / slide`` windows. On a stream pass
    ``watermark`` (for example ``"10 minutes"``) to bound state.
    """
    local = with_local_time(posts, zone)
    if watermark:
        local = local.withWatermark("local_time", watermark)
    return windowed_tag_counts(local, size, slide, more_than)


def windowed_tag_counts(local: DataFrame, size: str = "1 hour", slide: str = "30 minutes",
                        more_than: int = 2) -> DataFrame:
    """Tag uses per sliding window of an existing ``local_time`` column, above a threshold."""
    tags = explode_tags(local.select("local_time", "hashtags"))
    counts = tags.groupBy(F.window("local_time", size, slide).alias("w"), "hashtag").count()
    return counts.where(F.col("count") > more_than).select(
        *_window_cols(F.col("w")), "hashtag", "count"
    )


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Uses per tag over all posts, largest first; repeats in a post count."""
    return (
        explode_tags(posts.select("hashtags"))
        .groupBy("hashtag").count()
        .orderBy(F.col("count").desc())
    )


def hashtags_per_persian_day(posts: DataFrame) -> DataFrame:
    """Tag uses per Jalali day (characters 1-10 of ``sendTimePersian``)."""
    return (
        explode_tags(
            posts.where(F.col("sendTimePersian").isNotNull())
            .select(F.substring("sendTimePersian", 1, 10).alias("persian_day"), "hashtags")
        )
        .groupBy("persian_day", "hashtag").count()
    )


def hourly_sender_activity(posts: DataFrame, size: str = "1 hour", zone: str = TEHRAN,
                           watermark: str | None = None) -> DataFrame:
    """Posts per sender per tumbling local-time window."""
    local = with_local_time(posts, zone)
    if watermark:
        local = local.withWatermark("local_time", watermark)
    counts = local.groupBy(F.window("local_time", size).alias("w"), "senderUsername").count()
    return counts.select(*_window_cols(F.col("w")), "senderUsername", "count")


def latest_versions(changelog: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """Newest row per key of an update-mode changelog.

    An aggregate over ``max(struct(version, row))`` keeps one row per key
    with map-side partial aggregation; versions are never summed.
    """
    others = [c for c in changelog.columns if c not in keys and c != version]
    latest = changelog.groupBy(*keys).agg(
        F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])


def top_senders_latest_window(activity: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most active senders of the newest window.

    Ties go to the smaller sender name, nulls last. One top-n over
    (window start descending, count descending, sender): every row of the
    newest window ranks before any older row, so the first ``n`` rows hold
    the newest window's top ``n`` (plus older rows when it has fewer, which
    are then dropped). The top-n is a per-task top-n merged once, so only
    ``n`` rows per task cross the network and no second pass finds the
    newest window.
    """
    order = [F.col("window_start").desc(), F.col("count").desc(), F.col("senderUsername").asc_nulls_last()]
    top = activity.orderBy(*order).limit(n)
    newest = F.max("window_start").over(Window.partitionBy())
    return (
        top.withColumn("_newest", newest)
        .where(F.col("window_start") == F.col("_newest"))
        .orderBy(F.col("count").desc(), F.col("senderUsername").asc_nulls_last())
        .select("window_start", "window_end", "senderUsername", "count")
    )


def window_activity_totals(activity: DataFrame) -> DataFrame:
    """Per window: total posts and distinct non-null senders, newest first.

    Works on per-(window, sender) counts, so distinct senders are a plain
    count of non-null sender keys: no distinct aggregate, one shuffle.
    """
    return (
        activity.groupBy("window_start", "window_end")
        .agg(F.sum("count").alias("total_tweets"), F.count("senderUsername").alias("total_users"))
        .orderBy(F.col("window_start").desc())
    )


def persian_year_posts(posts: DataFrame, year: str = PERSIAN_YEAR) -> DataFrame:
    """Posts whose Jalali send year (characters 1-4) equals ``year``."""
    y, m, d = split_jalali(F.col("sendTimePersian"))
    return (
        posts.where(F.col("sendTimePersian").isNotNull())
        .withColumn("persianYear", y).withColumn("persianMonth", m).withColumn("persianDay", d)
        .where(F.col("persianYear") == year)
    )


YEARLY_USER_ACTIVITY_SQL = """
SELECT senderUsername, count(*) AS UserActivityCount
FROM {posts}
WHERE substring(sendTimePersian, 1, 4) = :year
GROUP BY senderUsername
ORDER BY UserActivityCount DESC
"""


def yearly_user_activity(posts: DataFrame, year: str = PERSIAN_YEAR) -> DataFrame:
    """Posts per sender in a Jalali year, as SQL over the named post view."""
    spark = posts.sparkSession
    return spark.sql(YEARLY_USER_ACTIVITY_SQL, args={"year": year}, posts=posts)


def daily_user_activity(posts: DataFrame, year: str = PERSIAN_YEAR) -> DataFrame:
    """Posts per Jalali day and sender within ``year``, newest day first."""
    return (
        persian_year_posts(posts, year)
        .groupBy("persianYear", "persianMonth", "persianDay", "senderUsername")
        .agg(F.count(F.lit(1)).alias("UserActivityCount"))
        .orderBy(
            F.col("persianYear").desc(), F.col("persianMonth").desc(),
            F.col("persianDay").desc(), F.col("UserActivityCount").desc(),
        )
    )


def post_type_counts(posts: DataFrame, year: str = PERSIAN_YEAR) -> DataFrame:
    """Posts per type within a Jalali year, largest first."""
    return (
        persian_year_posts(posts, year)
        .groupBy("type").agg(F.count(F.lit(1)).alias("TypeCount"))
        .orderBy(F.col("TypeCount").desc())
    )


DELIVERED = ["partition", "offset", "timestamp", "senderUsername", "sendTime", "content", "hashtags"]


def dedupe_posts(messages: DataFrame, key: str = "id", within: str | None = None, columns: list[str] = DELIVERED) -> DataFrame:
    """One message per post id: the earliest delivered (timestamp, partition, offset).

    Batch: an aggregate of ``min(struct(...))`` per id, partially aggregated
    map-side, so a hot id never gathers its copies into one task. Stream:
    with ``within`` set, ``dropDuplicatesWithinWatermark`` keeps the first
    arrival and bounds state by the broker-time watermark. ``columns`` names
    what to keep of the message, so that nothing else is read or sorted.
    """
    if messages.isStreaming:
        wm = messages.withWatermark("timestamp", within or "10 minutes")
        return wm.dropDuplicatesWithinWatermark([key]).select(key, *columns)
    order = ["timestamp", "partition", "offset"]
    first = messages.groupBy(key).agg(F.min(F.struct(*order, *[c for c in columns if c not in order])).alias("_m"))
    return first.select(key, *[F.col(f"_m.{c}").alias(c) for c in columns])


TAG_BLOCK = 100


def related_hashtags(posts: DataFrame) -> DataFrame:
    """How many posts use two tags together: hashtag_a, hashtag_b, posts and their Jaccard similarity.

    ``posts`` has one row per post with its ``hashtags``; repeats within a post
    count once. A post's tags are paired block by block, and the blocks are
    dealt out anew, so a post with thousands of tags is shared by many tasks.
    Tags are compared by code points.
    """
    tags = posts.select(F.array_sort(F.array_distinct(F.array_compact("hashtags"))).alias("tags")).where(F.size("tags") > 0)
    single = tags.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    last = F.floor((F.size("tags") - 1) / TAG_BLOCK).cast("int")
    block = lambda at: F.slice("tags", F.col(at) * TAG_BLOCK + 1, F.lit(TAG_BLOCK)).alias(f"tags_{at}")
    blocks = (tags.withColumn("a", F.explode(F.sequence(F.lit(0), last))).withColumn("b", F.explode(F.sequence("a", last)))
              .select(block("a"), block("b")).repartition(F.xxhash64("tags_a", "tags_b")))
    pairs = (blocks.select(F.explode("tags_a").alias("hashtag_a"), "tags_b")
             .select("hashtag_a", F.explode("tags_b").alias("hashtag_b")).where("hashtag_a < hashtag_b")
             .groupBy("hashtag_a", "hashtag_b").agg(F.count("*").alias("posts")))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("tag").alias(f"hashtag_{side}"), F.col("count").alias(f"with_{side}")), f"hashtag_{side}")
    return pairs.select("hashtag_a", "hashtag_b", "posts",
                        (F.col("posts") / (F.col("with_a") + F.col("with_b") - F.col("posts"))).alias("similarity"))


def lateness_report(messages: DataFrame, late_after_s: int = 600, zone: str = TEHRAN) -> DataFrame:
    """Arrival lag (broker time minus event time) per local event hour."""
    ts = utc_instant(F.col("sendTime"))
    lag = F.floor(
        (F.unix_micros("timestamp") - F.unix_micros(ts)) / F.lit(1_000_000)
    ).cast("bigint")
    hour = F.date_trunc("hour", wall_clock(ts, zone))
    return (
        messages.select(hour.alias("hour_start"), lag.alias("lag"))
        .where(F.col("hour_start").isNotNull())
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.max("lag").alias("max_lag_s"),
            F.count(F.when(F.col("lag") > late_after_s, True)).alias("late_posts"),
        )
    )


def jalali_send_time_check(messages: DataFrame, zone: str = TEHRAN) -> DataFrame:
    """Posts whose Jalali label disagrees with their UTC send time.

    The expected label is the ``zone`` wall clock of ``sendTime`` written as
    Jalali ``yyyy/MM/dd HH:mm``, computed natively (see
    :mod:`tidewater.functions.jalali`).
    """
    from tidewater.functions.jalali import jalali_label

    ts = utc_instant(F.col("sendTime"))
    expected = jalali_label(wall_clock(ts, zone), "/", with_seconds=False)
    return (
        messages.withColumn("expected", expected)
        .where(F.col("expected").isNotNull() & F.col("sendTimePersian").isNotNull()
               & (F.col("sendTimePersian") != F.col("expected")))
        .select("partition", "offset", "id", "sendTime", "sendTimePersian", "expected")
    )
