"""Text statistics and word counts over a body of text.

Text arrives as documents; lines are cut at CRLF, LF or CR. Statistics are
computed per document without exploding lines, and word counts explode
words straight from the text, so a 20,000-word document costs one row in
and its words out, with map-side partial counts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import (
    NON_SPACE_RUN, line_chars, line_count, space_tokens, text_lines, without_final_break, words,
)


def lines_of(docs: DataFrame, column: str = "text") -> DataFrame:
    """One row per line (``value``), in the shape of a text-file scan."""
    return docs.select(F.explode(text_lines(F.col(column))).alias("value"))


def text_stats(docs: DataFrame, column: str = "text") -> DataFrame:
    """Totals of characters (code points, breaks excluded), words and lines.

    Characters and lines come from length arithmetic on literal replacements
    and words from one regex count, all per document: no explode, no shuffle
    beyond the final one-row aggregate.
    """
    t = F.col(column)
    per_doc = docs.select(
        line_chars(t).alias("chars"),
        F.regexp_count(t, F.lit(NON_SPACE_RUN)).alias("words"),
        line_count(t).alias("lines"),
    )
    return per_doc.agg(
        F.coalesce(F.sum("chars"), F.lit(0)).cast("bigint").alias("chars"),
        F.coalesce(F.sum("words"), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def word_frequencies(docs: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each lower-cased word."""
    return docs.select(F.explode(words(F.col(column))).alias("word")).groupBy("word").count()


def most_used_word(docs: DataFrame, column: str = "text") -> DataFrame:
    """The greatest (count, word) pair; no row when there is no word."""
    best = word_frequencies(docs, column).agg(F.max(F.struct("count", "word")).alias("_b"))
    return best.where(F.col("_b").isNotNull()).select(
        F.col("_b.word").alias("word"), F.col("_b.count").alias("count")
    )


def running_word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Count per space-separated token, case-sensitive, empty tokens included."""
    return lines.select(F.explode(space_tokens(F.col(column))).alias("word")).groupBy("word").count()


def document_word_count(docs: DataFrame, column: str = "text") -> DataFrame:
    """:func:`running_word_count` over the lines of documents, in one pass.

    A line break separates tokens exactly as a space does, so splitting the
    text once on breaks and spaces gives every line's tokens without
    exploding lines first.
    """
    t = F.col(column)
    tokens = F.split(without_final_break(t), r"\r\n|\n|\r| ", -1)
    return (
        docs.where(t.isNotNull() & (F.length(t) > 0))
        .select(F.explode(tokens).alias("word"))
        .groupBy("word").count()
    )
