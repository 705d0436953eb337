"""Jobs over landed API pages (``feed_pages``): ingest and tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import session
from tidewater.operators import feeds as ops
from tidewater.operators import threads
from tidewater.sources import post_table
from tidewater.sources.tables import read_table
from tidewater.sources.topics import publish_batch


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "feed_pages")


def feed_post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed keyed post messages from post pages; bad pages to a rejects table."""
    pages = feed_pages(spark, data_dir)
    ops.page_rejects(pages, "posts", "items").write.mode("overwrite").parquet(
        session.run_dir(spark, "feed_page_rejects")
    )
    topic = session.run_dir(spark, "raw_post_topic")
    publish_batch(ops.cleanse_posts(pages), topic)
    return spark.read.parquet(topic).select("page_id", "item_index", "key", "value")


# DuckDB: items of successful post pages, in array order.
POST_PAGE_ITEMS_SQL = """
WITH pages AS (
  SELECT page_id, body FROM feed_pages
  WHERE source = 'posts' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.items') = 'ARRAY'
),
items AS (
  SELECT page_id, CAST(i - 1 AS INTEGER) AS item_index, json_extract(body, '$.items')[i - 1] AS item
  FROM pages, range(1, 1 + CAST(json_array_length(body, '$.items') AS BIGINT)) AS r(i)
),
cleansed AS (
  SELECT page_id, item_index, item ->> 'id' AS key,
         json_object('id', item -> 'id', 'content', item -> 'content', 'sendTime', item -> 'sendTime',
                     'sendTimePersian', item -> 'sendTimePersian', 'senderName', item -> 'senderName',
                     'senderUsername', item -> 'senderUsername', 'type', item -> 'type',
                     'raw-data', CASE WHEN coalesce(item ->> 'image', '') != ''
                                      THEN json_merge_patch(item, '{"image": null}') ELSE item END) AS value
  FROM items
  WHERE json_type(item) = 'OBJECT' AND item ->> 'content' IS NOT NULL AND item ->> 'content' != ''
)
"""

FEED_POST_INGEST_SQL = POST_PAGE_ITEMS_SQL + "SELECT page_id, item_index, key, value FROM cleansed"


def discussion_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each polled post's discussion thread, found by following reply links in both directions."""
    return threads.discussion_threads(threads.reply_links(feed_pages(spark, data_dir)))


# DuckDB: each id's least reachable id, by spreading over links in both directions.
DISCUSSION_THREADS_SQL = "WITH RECURSIVE" + POST_PAGE_ITEMS_SQL.removeprefix("\nWITH") + """
, posts AS (
  SELECT DISTINCT item ->> 'id' AS id, nullif(item ->> 'parentId', '') AS parent FROM items
  WHERE json_type(item) = 'OBJECT' AND coalesce(item ->> 'content', '') != '' AND item ->> 'id' IS NOT NULL
),
links AS (
  SELECT id AS a, parent AS b FROM posts WHERE parent IS NOT NULL
  UNION SELECT parent, id FROM posts WHERE parent IS NOT NULL
),
reached AS (
  SELECT id, id AS other FROM posts
  UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other
),
named AS (SELECT id, min(other) AS thread_id FROM reached GROUP BY id)
SELECT id, thread_id, count(*) OVER (PARTITION BY thread_id) AS posts FROM named
"""


def sender_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders of polled posts ranked by who answers them."""
    return threads.sender_influence(feed_pages(spark, data_dir))


# DuckDB: what every sender passes on to those it answers, summed over 200 steps.
SENDER_INFLUENCE_SQL = "WITH RECURSIVE" + POST_PAGE_ITEMS_SQL.removeprefix("\nWITH") + """
, posts AS (
  SELECT DISTINCT item ->> 'id' AS id, item ->> 'senderUsername' AS sender, item ->> 'parentId' AS parent FROM items
  WHERE json_type(item) = 'OBJECT' AND coalesce(item ->> 'content', '') != '' AND item ->> 'id' IS NOT NULL
    AND item ->> 'senderUsername' IS NOT NULL
),
answers AS (SELECT DISTINCT r.sender AS a, p.sender AS b FROM posts r JOIN posts p ON p.id = r.parent WHERE r.sender <> p.sender),
shares AS (SELECT a, b, 0.85::DOUBLE / count(*) OVER (PARTITION BY a) AS share FROM answers),
moved AS (
  SELECT DISTINCT sender, 0 AS step, 1.0::DOUBLE AS score FROM posts
  UNION ALL SELECT b, step + 1, sum(score * share) FROM moved JOIN shares ON a = sender WHERE step < 200 GROUP BY b, step
)
SELECT sender, (SELECT count(*) FROM answers WHERE b = sender) AS repliers, sum(score) / sum(sum(score)) OVER () AS score
FROM moved GROUP BY sender
"""


def current_posts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge all pages into the stored table of posts and read it; ``table`` is its folder, by default a new one."""
    table = table or session.run_dir(spark, "current_posts")
    post_table.merge_pages(feed_pages(spark, data_dir), table)
    return post_table.current_posts(spark, table)


CURRENT_POSTS_SQL = POST_PAGE_ITEMS_SQL + """
, versions AS (
  SELECT item ->> 'id' AS id, item, timezone('UTC', fetched_at) AS t,
         row_number() OVER (PARTITION BY item ->> 'id' ORDER BY fetched_at DESC, page_id DESC, item_index) AS age
  FROM items JOIN feed_pages USING (page_id)
  WHERE json_type(item) = 'OBJECT' AND coalesce(item ->> 'content', '') != '' AND item ->> 'id' IS NOT NULL
),
seen AS (SELECT id, min(t) AS first_seen, max(t) AS last_seen FROM versions GROUP BY id)
SELECT id, item ->> 'content' AS content, item ->> 'senderUsername' AS senderUsername, item ->> 'sendTime' AS sendTime, item ->> 'type' AS type,
       CASE WHEN json_type(item, '$.likeCount') IN ('UBIGINT', 'BIGINT') THEN CAST(item ->> 'likeCount' AS BIGINT) END AS likeCount,
       CASE WHEN json_type(item, '$.commentCount') IN ('UBIGINT', 'BIGINT') THEN CAST(item ->> 'commentCount' AS BIGINT) END AS commentCount,
       first_seen, last_seen
FROM versions JOIN seen USING (id) WHERE age = 1
"""


def feed_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls before which posts may have been missed."""
    return ops.poll_gaps(feed_pages(spark, data_dir))


FEED_POLL_GAPS_SQL = POST_PAGE_ITEMS_SQL + """
, ids AS (SELECT DISTINCT page_id, item ->> 'id' AS id FROM items WHERE json_type(item) = 'OBJECT' AND item ->> 'id' IS NOT NULL),
polls AS (SELECT page_id, timezone('UTC', fetched_at) AS fetched_at, row_number() OVER (ORDER BY fetched_at, page_id) AS place
          FROM feed_pages WHERE page_id IN (SELECT page_id FROM ids)),
shown AS (SELECT *, lag(place) OVER (PARTITION BY id ORDER BY place) AS before FROM ids JOIN polls USING (page_id))
SELECT page_id, fetched_at, count(*) AS posts, count(*) FILTER (WHERE before IS NULL) AS new_posts,
       place > 1 AND count(*) FILTER (WHERE before = place - 1) = 0 AS gap
FROM shown GROUP BY page_id, fetched_at, place
"""


def feed_profile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per profile, published keyed by username, read back from the topic."""
    topic = session.run_dir(spark, "profile_topic")
    publish_batch(ops.profile_messages_from_pages(feed_pages(spark, data_dir)), topic)
    return spark.read.parquet(topic).select("page_id", "item_index", "key", "value")


FEED_PROFILE_INGEST_SQL = """
SELECT page_id, CAST(i - 1 AS INTEGER) AS item_index,
       json_extract_string(json_extract(body, '$.results')[i - 1], '$.login.username') AS key,
       json_extract(body, '$.results')[i - 1] AS value
FROM feed_pages, range(1, 1 + CAST(json_array_length(body, '$.results') AS BIGINT)) AS r(i)
WHERE source = 'profiles' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.results') = 'ARRAY'
"""


def post_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged post messages from the cleansed ones, keyed by post id."""
    return ops.tag_posts(ops.cleanse_posts(feed_pages(spark, data_dir)))


POST_TAGGING_SQL = POST_PAGE_ITEMS_SQL + """
, fields AS (
  SELECT page_id, item_index,
         value ->> 'id' AS id, value ->> 'content' AS content, value ->> 'sendTime' AS sendTime,
         value ->> 'sendTimePersian' AS sendTimePersian, value ->> 'senderName' AS senderName,
         value ->> 'senderUsername' AS senderUsername, value ->> 'type' AS type
  FROM cleansed
),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(sendTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(sendTime, '%Y-%m-%dT%H:%M:%SZ') END AS event_ts
  FROM fields
)
SELECT page_id, item_index, coalesce(id, '') AS key,
       json_object('id', coalesce(id, ''), 'content', coalesce(content, ''), 'sendTime', coalesce(sendTime, ''),
                   'sendTimePersian', coalesce(sendTimePersian, ''), 'senderName', coalesce(senderName, ''),
                   'senderUsername', coalesce(senderUsername, ''), 'type', coalesce(type, ''),
                   'hashtags', regexp_extract_all(coalesce(content, ''), '#([\\p{L}\\p{N}_]+)', 1),
                   'timestamp', coalesce(strftime(event_ts, '%Y-%m-%d %H:%M:%S'), ''),
                   'persian_timestamp', coalesce(strftime(timezone('Asia/Tehran', timezone('UTC', event_ts)),
                                                          '%Y-%m-%d %H:%M:%S'), ''),
                   'persianYear', coalesce(substr(sendTimePersian, 1, 4), ''),
                   'persianMonth', coalesce(substr(sendTimePersian, 6, 2), ''),
                   'persianDay', coalesce(substr(sendTimePersian, 9, 2), '')) AS value
FROM timed
"""
