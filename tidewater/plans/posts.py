"""Jobs over the tagged post topic (``post_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import session
from tidewater.functions.messages import POST_SCHEMA, decode_messages, message_rejects
from tidewater.operators import posts as ops
from tidewater.operators import sketches
from tidewater.plans.posts_sql import DECODED_POSTS_SQL, jalali_label_sql
from tidewater.sources.tables import read_table

TOPIC_TABLE = "post_messages"


def post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw post topic."""
    session.prepare(spark)
    return read_table(spark, data_dir, TOPIC_TABLE)


def decoded_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable post messages with envelope and post fields."""
    return decode_messages(post_messages(spark, data_dir), POST_SCHEMA)


def prepare_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post table with event time, Tehran time and Jalali date parts."""
    return ops.prepare_posts(decoded_posts(spark, data_dir))


PREPARE_POSTS_SQL = DECODED_POSTS_SQL + """
SELECT id, content, sendTime, sendTimePersian, senderName, senderUsername, type, hashtags,
       event_ts AS "timestamp", local_time AS persian_timestamp,
       substr(sendTimePersian, 1, 4) AS persianYear, substr(sendTimePersian, 6, 2) AS persianMonth,
       substr(sendTimePersian, 9, 2) AS persianDay
FROM timed
"""


def post_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose value is not a decodable JSON post, written to their own table."""
    rejects = message_rejects(post_messages(spark, data_dir), POST_SCHEMA)
    path = session.run_dir(spark, "post_message_rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


POST_MESSAGE_REJECTS_SQL = """
SELECT "topic", "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       decode(value) AS value
FROM post_messages
WHERE value IS NULL OR NOT json_valid(decode(value)) OR json_type(decode(value)) != 'OBJECT'
"""


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags used more than twice per sliding local hour window."""
    return ops.trending_hashtags(decoded_posts(spark, data_dir))


TRENDING_HASHTAGS_SQL = DECODED_POSTS_SQL + """
, tags AS (
  SELECT local_time, unnest(hashtags) AS hashtag FROM timed WHERE local_time IS NOT NULL
),
windows AS (
  SELECT unnest([time_bucket(INTERVAL 30 MINUTE, local_time),
                 time_bucket(INTERVAL 30 MINUTE, local_time) - INTERVAL 30 MINUTE]) AS window_start,
         hashtag
  FROM tags
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, hashtag, count(*) AS "count"
FROM windows GROUP BY window_start, hashtag HAVING count(*) > 2
"""


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses per tag over the whole topic, largest first."""
    return ops.hashtag_counts(decoded_posts(spark, data_dir))


HASHTAG_COUNTS_SQL = DECODED_POSTS_SQL + """
SELECT hashtag, count(*) AS "count"
FROM (SELECT unnest(hashtags) AS hashtag FROM posts)
GROUP BY hashtag ORDER BY "count" DESC
"""


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per post id, the earliest delivered."""
    return ops.dedupe_posts(decoded_posts(spark, data_dir))


DEDUPE_POSTS_SQL = DECODED_POSTS_SQL + """
SELECT id, "partition", "offset", broker_ts AS "timestamp", senderUsername, sendTime, content, hashtags
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY broker_ts, "partition", "offset") AS rn
  FROM posts
) WHERE rn = 1
"""


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags used together in posts, with the share of their posts that have both."""
    return ops.related_hashtags(ops.dedupe_posts(decoded_posts(spark, data_dir), columns=["hashtags"]))


RELATED_HASHTAGS_SQL = DECODED_POSTS_SQL + """
, firsts AS (
  SELECT row_number() OVER () AS post, hashtags FROM (SELECT DISTINCT ON (id) * FROM timed ORDER BY id, broker_ts, "partition", "offset")
),
tags AS (SELECT DISTINCT post, tag FROM (SELECT post, unnest(hashtags) AS tag FROM firsts) WHERE tag IS NOT NULL),
uses AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
pairs AS (
  SELECT a.tag AS hashtag_a, b.tag AS hashtag_b, count(*) AS posts
  FROM tags a JOIN tags b ON a.post = b.post AND a.tag < b.tag GROUP BY 1, 2
)
SELECT hashtag_a, hashtag_b, posts, posts / (x.n + y.n - posts) AS similarity
FROM pairs JOIN uses x ON x.tag = hashtag_a JOIN uses y ON y.tag = hashtag_b
"""


def deduplicated_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending tags counting each post id once."""
    return ops.trending_hashtags(dedupe_posts(spark, data_dir))


DEDUPLICATED_TRENDING_HASHTAGS_SQL = DECODED_POSTS_SQL + """
, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY broker_ts, "partition", "offset") AS rn
    FROM timed
  ) WHERE rn = 1
),
tags AS (
  SELECT local_time, unnest(hashtags) AS hashtag FROM firsts WHERE local_time IS NOT NULL
),
windows AS (
  SELECT unnest([time_bucket(INTERVAL 30 MINUTE, local_time),
                 time_bucket(INTERVAL 30 MINUTE, local_time) - INTERVAL 30 MINUTE]) AS window_start,
         hashtag
  FROM tags
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, hashtag, count(*) AS "count"
FROM windows GROUP BY window_start, hashtag HAVING count(*) > 2
"""


def hashtags_per_persian_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag uses per Jalali day."""
    return ops.hashtags_per_persian_day(decoded_posts(spark, data_dir))


HASHTAGS_PER_PERSIAN_DAY_SQL = DECODED_POSTS_SQL + """
SELECT persian_day, hashtag, count(*) AS "count"
FROM (SELECT substr(sendTimePersian, 1, 10) AS persian_day, unnest(hashtags) AS hashtag
      FROM posts WHERE sendTimePersian IS NOT NULL)
GROUP BY persian_day, hashtag
"""


def hourly_sender_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per sender per local hour."""
    return ops.hourly_sender_activity(decoded_posts(spark, data_dir))


HOURLY_SENDER_ACTIVITY_SQL = DECODED_POSTS_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, local_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, local_time) + INTERVAL 1 HOUR AS window_end,
       senderUsername, count(*) AS "count"
FROM timed WHERE local_time IS NOT NULL
GROUP BY 1, 2, 3
"""


def top_senders_latest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active senders of the newest local hour."""
    return ops.top_senders_latest_window(hourly_sender_activity(spark, data_dir), 10)


TOP_SENDERS_LATEST_HOUR_SQL = DECODED_POSTS_SQL + """
, activity AS (
  SELECT time_bucket(INTERVAL 1 HOUR, local_time) AS window_start,
         time_bucket(INTERVAL 1 HOUR, local_time) + INTERVAL 1 HOUR AS window_end,
         senderUsername, count(*) AS "count"
  FROM timed WHERE local_time IS NOT NULL GROUP BY 1, 2, 3
)
SELECT window_start, window_end, senderUsername, "count"
FROM activity WHERE window_start = (SELECT max(window_start) FROM activity)
ORDER BY "count" DESC, senderUsername ASC NULLS LAST
LIMIT 10
"""


def window_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and distinct senders per local hour, newest first."""
    return ops.window_activity_totals(hourly_sender_activity(spark, data_dir))


WINDOW_ACTIVITY_TOTALS_SQL = DECODED_POSTS_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, local_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, local_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_tweets, count(DISTINCT senderUsername) AS total_users
FROM timed WHERE local_time IS NOT NULL
GROUP BY 1, 2 ORDER BY window_start DESC
"""


def yearly_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per sender in Jalali year 1400."""
    return ops.yearly_user_activity(decoded_posts(spark, data_dir))


YEARLY_USER_ACTIVITY_SQL = DECODED_POSTS_SQL + """
SELECT senderUsername, count(*) AS UserActivityCount
FROM posts WHERE substr(sendTimePersian, 1, 4) = '1400'
GROUP BY senderUsername ORDER BY UserActivityCount DESC
"""


def daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per Jalali day and sender in year 1400, newest day first."""
    return ops.daily_user_activity(decoded_posts(spark, data_dir))


DAILY_USER_ACTIVITY_SQL = DECODED_POSTS_SQL + """
SELECT substr(sendTimePersian, 1, 4) AS persianYear, substr(sendTimePersian, 6, 2) AS persianMonth,
       substr(sendTimePersian, 9, 2) AS persianDay, senderUsername, count(*) AS UserActivityCount
FROM posts WHERE sendTimePersian IS NOT NULL AND substr(sendTimePersian, 1, 4) = '1400'
GROUP BY 1, 2, 3, 4
ORDER BY persianYear DESC, persianMonth DESC, persianDay DESC, UserActivityCount DESC
"""


def post_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per type in Jalali year 1400."""
    return ops.post_type_counts(decoded_posts(spark, data_dir))


POST_TYPE_COUNTS_SQL = DECODED_POSTS_SQL + """
SELECT type, count(*) AS TypeCount
FROM posts WHERE substr(sendTimePersian, 1, 4) = '1400'
GROUP BY type ORDER BY TypeCount DESC
"""


def jalali_send_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose Jalali label disagrees with their send time."""
    return ops.jalali_send_time_check(decoded_posts(spark, data_dir))


JALALI_SEND_TIME_CHECK_SQL = DECODED_POSTS_SQL + f"""
SELECT "partition", "offset", id, sendTime, sendTimePersian, expected
FROM (SELECT *, {jalali_label_sql('local_time', '/', False)} AS expected FROM timed
      WHERE local_time IS NOT NULL AND sendTimePersian IS NOT NULL)
WHERE sendTimePersian != expected
"""


def post_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag per local event hour."""
    return ops.lateness_report(decoded_posts(spark, data_dir))


POST_LATENESS_REPORT_SQL = DECODED_POSTS_SQL + """
SELECT date_trunc('hour', local_time) AS hour_start, count(*) AS posts,
       max(lag) AS max_lag_s, count(*) FILTER (WHERE lag > 600) AS late_posts
FROM (SELECT local_time,
             CAST(floor((epoch_us(broker_ts) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lag
      FROM timed WHERE local_time IS NOT NULL)
GROUP BY 1
"""


def hourly_sender_sketches(spark: SparkSession, data_dir: str) -> str:
    """Store one HLL sketch of senders per local hour; returns the folder written."""
    local = ops.with_local_time(decoded_posts(spark, data_dir))
    hourly = local.select(F.window("local_time", "1 hour").alias("w"), "senderUsername").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "senderUsername"
    )
    sk = sketches.distinct_sketches(hourly, ["window_start", "window_end"], "senderUsername")
    path = session.run_dir(spark, "hourly_sender_sketches")
    sk.write.mode("overwrite").parquet(path)
    return path


def approx_hourly_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct senders per local hour, from stored hourly sketches.

    The hourly HLL sketches are written to the shared folder first, so daily
    or whole-span counts can later merge them (:func:`merged_distinct_senders`).
    """
    return sketches.estimate(spark.read.parquet(hourly_sender_sketches(spark, data_dir)), "approx_users")


def merged_distinct_senders(spark: SparkSession, sketch_path: str, by_day: bool = True) -> DataFrame:
    """Distinct senders per local day (or over the whole span) from stored hourly sketches."""
    stored = spark.read.parquet(sketch_path)
    if by_day:
        stored = stored.withColumn("day", F.to_date("window_start"))
        return sketches.estimate(sketches.merge_sketches(stored, ["day"]), "approx_users")
    return sketches.estimate(sketches.merge_sketches(stored, []), "approx_users")


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct senders per hashtag."""
    tags = ops.explode_tags(decoded_posts(spark, data_dir).select("senderUsername", "hashtags"))
    sk = sketches.distinct_sketches(tags.where(F.col("senderUsername").isNotNull()), ["hashtag"], "senderUsername")
    return sketches.estimate(sk, "approx_senders")


def prepared_posts_orc_table(spark: SparkSession, data_dir: str, mode: str = "replace") -> DataFrame:
    """The typed post table stored as an ORC table in the catalog, then read back.

    With ``append`` the posts are added to the table where it already lies.
    """
    from tidewater.sources.lake import write_orc_table

    name = "prepared_posts"
    adds = mode == "append" and spark.catalog.tableExists(name)
    path = None if adds else session.run_dir(spark, "prepared_posts_orc")
    write_orc_table(prepare_posts(spark, data_dir), name, path=path, mode=mode)
    return spark.table(name)
