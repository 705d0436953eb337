"""Discussion threads and influential senders from the reply links of polled posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.feeds import post_items
from tidewater.operators.graphs import components, influence
from tidewater.session import stored


def reply_links(pages: DataFrame) -> DataFrame:
    """(id, parent) of every non-empty post on successful post pages, as text; parent is null without a link."""
    text = lambda name: F.expr(f"try_variant_get(_v, '$.{name}', 'string')")
    return post_items(pages).select(text("id").alias("id"), F.nullif(text("parentId"), F.lit("")).alias("parent")).where("id IS NOT NULL")


def discussion_threads(replies: DataFrame) -> DataFrame:
    """Each distinct ``id`` of (id, parent) with its thread and the thread's number of posts.

    Posts that any chain of links joins, in either direction, are one thread,
    named after its least id. A parent that is not among the posts joins its
    replies and can name the thread, but is not counted. Links of a post to
    itself and circles change nothing. Ids are compared by code points.
    """
    replies = stored(replies.distinct(), "replies")
    threads = components(replies.select(F.col("id").alias("a"), F.col("parent").alias("b")))
    named = (replies.select("id").distinct().join(threads.withColumnRenamed("node", "id"), "id", "left")
             .select("id", F.coalesce("root", "id").alias("thread_id")))
    sizes = named.groupBy("thread_id").agg(F.count("*").alias("posts"))
    return named.join(sizes, "thread_id").select("id", "thread_id", "posts")


def sender_influence(pages: DataFrame) -> DataFrame:
    """Per sender of polled posts: how many others answer it, and its :func:`influence` through these answers.

    Posts without an id or a sender are left out, and several answers of one
    sender to another count once.
    """
    text = lambda name: F.expr(f"try_variant_get(_v, '$.{name}', 'string')")
    posts = stored(post_items(pages).select(text("id").alias("id"), text("senderUsername").alias("sender"), text("parentId").alias("parent"))
                   .where("id IS NOT NULL AND sender IS NOT NULL").distinct(), "sent-posts")
    replies, sent = posts.select(F.col("sender").alias("a"), "parent").distinct(), posts.select(F.col("id").alias("parent"), F.col("sender").alias("b"))
    answers = stored(replies.join(sent.distinct(), "parent").where("a <> b").select("a", "b").distinct(), "answers")
    repliers = answers.groupBy(F.col("b").alias("node")).agg(F.count("*").alias("repliers"))
    return influence(posts.select(F.col("sender").alias("node")), answers).join(repliers, "node", "left").select(
        F.col("node").alias("sender"), F.coalesce("repliers", F.lit(0).cast("bigint")).alias("repliers"), "score")
