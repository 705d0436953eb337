"""Landed API pages to keyed messages, and the post-tagging job.

Pages are raw HTTP responses (``status``, ``body``). Items inside a body are
kept as raw JSON text and handled as Variant values, so fields the job does
not know about pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.jalali import split_jalali
from tidewater.functions.messages import is_json_object
from tidewater.functions.text import hashtags
from tidewater.functions.times import TEHRAN, utc_instant, wall_clock
from tidewater.operators.intervals import with_latest
from tidewater.session import stored

POST_FIELDS = ["id", "content", "sendTime", "sendTimePersian", "senderName", "senderUsername", "type"]


def _page_schema(items_field: str) -> T.StructType:
    return T.StructType([T.StructField(items_field, T.ArrayType(T.StringType()))])


def _parsed_pages(pages: DataFrame, source: str, items_field: str) -> DataFrame:
    parsed = F.from_json(F.col("body"), _page_schema(items_field))
    return (
        pages.where((F.col("source") == source) & (F.col("status") == 200))
        .withColumn("_p", parsed)
        .withColumn("_ok", is_json_object(F.col("body")))
    )


def page_items(pages: DataFrame, source: str = "posts", items_field: str = "items",
               keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per element of a successful page's item array: item_index, item and the columns to keep of the page."""
    ok = _parsed_pages(pages, source, items_field).where("_ok")
    return ok.select(*keep, F.posexplode(f"_p.{items_field}").alias("item_index", "item")).select(
        *keep, F.col("item_index").cast("int"), "item",
        F.expr("try_parse_json(item)").alias("_v"),
    )


def page_rejects(pages: DataFrame, source: str = "posts", items_field: str = "items") -> DataFrame:
    """Successful pages of ``source`` whose body is not one JSON object."""
    return _parsed_pages(pages, source, items_field).where(~F.col("_ok")).select("page_id", "fetched_at", "body")


def _field(v: str, name: str, as_type: str | None = None) -> Column:
    if as_type:
        return F.expr(f"try_variant_get({v}, '$.{name}', '{as_type}')")
    return F.expr(f"try_variant_get({v}, '$.{name}', 'variant')")


def post_items(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Items of post pages whose content is neither null nor empty."""
    content = _field("_v", "content", "string")
    return page_items(pages, "posts", "items", keep).where(content.isNotNull() & (content != ""))


def cleanse_posts(pages: DataFrame) -> DataFrame:
    """Keyed post messages from post pages; items with empty content are skipped.

    The value holds the seven post fields (null when absent) and
    ``raw-data``: the whole item, minus ``image`` when it is non-empty.
    """
    raw = F.expr(
        "map_filter(try_variant_get(_v, '$', 'map<string,variant>'), "
        "(k, x) -> NOT (k = 'image' AND coalesce(try_variant_get(x, '$', 'string'), '') NOT IN ('', '[]', '{}')))"
    )
    value = F.to_json(
        F.struct(*[_field("_v", f).alias(f) for f in POST_FIELDS], raw.alias("raw-data")),
        {"ignoreNullFields": "false"},
    )
    return post_items(pages).select(
        "page_id", "item_index", _field("_v", "id", "string").alias("key"), value.alias("value")
    )


def poll_gaps(pages: DataFrame) -> DataFrame:
    """Per page of posts, in order of fetched_at and page_id: posts, new_posts and whether posts may be missing before it.

    A page lists the newest posts, so there is a ``gap`` if it shares none with
    the page just before. Posts without an id are ignored, and so are pages
    that hold no others. Only counts per hour are ordered in one task.
    """
    ids = stored(page_items(pages, keep=("fetched_at", "page_id")).select("fetched_at", "page_id", _field("_v", "id", "string").alias("id"))
                 .where("id IS NOT NULL").distinct(), "page-ids")
    place = F.struct("fetched_at", "page_id")
    polls = with_latest(ids.groupBy("fetched_at", "page_id").agg(F.count("*").alias("posts")), "before", place, [], ["fetched_at", "page_id"])
    new = ids.groupBy("id").agg(F.min(place).alias("first")).groupBy("first.page_id").agg(F.count("*").alias("new_posts"))
    shared = (ids.join(polls.select("page_id", F.col("before.page_id").alias("before")), "page_id").select("page_id", "before", "id")
              .join(ids.select(F.col("page_id").alias("before"), "id"), ["before", "id"], "left_semi").select("page_id").distinct())
    return (polls.join(new, "page_id", "left").join(shared.withColumn("shared", F.lit(True)), "page_id", "left")
            .select("page_id", "fetched_at", "posts", F.coalesce("new_posts", F.lit(0).cast("bigint")).alias("new_posts"),
                    F.expr("before IS NOT NULL AND shared IS NULL").alias("gap")))


POST_STATE = """id string, newest struct<fetched_at: timestamp, page_id: bigint, place: int, content: string, senderUsername: string,
    sendTime: string, type: string, likeCount: bigint, commentCount: bigint>, first_seen timestamp, last_seen timestamp"""


def post_states(pages: DataFrame) -> DataFrame:
    """What some pages say of each post: its newest version and when it was first and last seen (POST_STATE)."""
    whole = lambda name: F.when(F.expr(f"schema_of_variant(try_variant_get(_v, '$.{name}', 'variant'))") == "BIGINT", _field("_v", name, "bigint"))
    version = F.struct(
        "fetched_at", "page_id", (-F.col("item_index")).alias("place"),
        *[_field("_v", name, "string").alias(name) for name in ("content", "senderUsername", "sendTime", "type")],
        *[whole(name).alias(name) for name in ("likeCount", "commentCount")])
    return merged_states(post_items(pages, ("fetched_at", "page_id")).select(
        _field("_v", "id", "string").alias("id"), version.alias("newest"),
        F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen")).where("id IS NOT NULL"))


def merged_states(states: DataFrame) -> DataFrame:
    """One state per post. Order and repeats of the states change nothing."""
    return states.groupBy("id").agg(F.max("newest").alias("newest"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def profile_messages_from_pages(pages: DataFrame) -> DataFrame:
    """One message per profile in ``results``, keyed by ``login.username``."""
    items = page_items(pages, "profiles", "results")
    return items.select(
        "page_id", "item_index",
        F.expr("try_variant_get(_v, '$.login.username', 'string')").alias("key"),
        F.col("item").alias("value"),
    )


TAGGED_FIELDS = POST_FIELDS + [
    "hashtags", "timestamp", "persian_timestamp", "persianYear", "persianMonth", "persianDay",
]

_RAW_POST = T.StructType([T.StructField(f, T.StringType()) for f in POST_FIELDS])


def tag_posts(messages: DataFrame, zone: str = TEHRAN) -> DataFrame:
    """Tagged post messages from cleansed ones: drop raw-data, add tags and times.

    ``timestamp`` and ``persian_timestamp`` are written as
    ``yyyy-MM-dd HH:mm:ss`` text; every null scalar becomes ``""`` and a null
    tag array ``[]``, so each message carries all thirteen keys.
    """
    p = F.from_json(F.col("value"), _RAW_POST)
    ts = utc_instant(F.col("_p.sendTime"))
    y, m, d = split_jalali(F.col("_p.sendTimePersian"))
    fmt = "yyyy-MM-dd HH:mm:ss"
    fields = [F.col(f"_p.{f}").alias(f) for f in POST_FIELDS] + [
        hashtags(F.col("_p.content")).alias("hashtags"),
        F.date_format(ts, fmt).alias("timestamp"),
        F.date_format(wall_clock(ts, zone), fmt).alias("persian_timestamp"),
        y.alias("persianYear"), m.alias("persianMonth"), d.alias("persianDay"),
    ]
    filled = [
        F.coalesce(c, F.array().cast("array<string>")).alias("hashtags") if name == "hashtags"
        else F.coalesce(c, F.lit("")).alias(name)
        for name, c in zip(TAGGED_FIELDS, fields)
    ]
    keep = [c for c in messages.columns if c not in ("key", "value")]
    return (
        messages.withColumn("_p", p)
        .select(*keep, *filled)
        .select(*keep, F.col("id").alias("key"), F.to_json(F.struct(*TAGGED_FIELDS)).alias("value"))
    )
