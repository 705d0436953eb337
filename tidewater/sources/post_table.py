"""A stored table of polled posts that every run merges new pages into.

A run appends what its pages say of each post, and readers take the newest
version. The order of the runs and pages merged twice change nothing, so a run
that failed, at whatever point, is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.feeds import POST_STATE, merged_states, post_states


def merge_pages(pages: DataFrame, table: str) -> None:
    """Merge the posts of some pages into the table in the folder ``table``, which the first run creates."""
    post_states(pages).write.mode("append").parquet(table)


def current_posts(spark: SparkSession, table: str) -> DataFrame:
    """Each post's newest version, with the times of the first and last page that showed it."""
    states = merged_states(spark.read.schema(POST_STATE).parquet(table))
    fields = ("content", "senderUsername", "sendTime", "type", "likeCount", "commentCount")
    return states.select("id", *[f"newest.{name}" for name in fields], "first_seen", "last_seen")


def compact(spark: SparkSession, table: str, target: str) -> None:
    """Write the table with one row per post to the new folder ``target``, to go on with in place of ``table``."""
    merged_states(spark.read.schema(POST_STATE).parquet(table)).write.parquet(target)
