"""Jobs over a body of text (``documents.text``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import session
from tidewater.operators import wordcount as ops
from tidewater.sources.tables import read_table

# DuckDB: documents cut into lines at CRLF, LF or CR; a final break adds no line.
DOCUMENT_LINES_SQL = """
WITH lines AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\\r\\n|\\n|\\r)$', ''), '\\r\\n|\\n|\\r')) AS line
  FROM documents WHERE text IS NOT NULL AND length(text) > 0
)
"""


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "documents", spread=True).select("text")


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total characters, words and lines."""
    return ops.text_stats(documents(spark, data_dir))


TEXT_STATS_SQL = DOCUMENT_LINES_SQL + """
SELECT CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS chars,
       CAST(coalesce(sum(len(regexp_extract_all(line, '[^\\s\\x{85}\\p{Z}]+'))), 0) AS BIGINT) AS words,
       count(*) AS lines
FROM lines
"""


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per lower-cased word."""
    return ops.word_frequencies(documents(spark, data_dir))


WORD_FREQUENCIES_SQL = """
SELECT word, count(*) AS "count"
FROM (SELECT lower(unnest(regexp_extract_all(text, '[\\p{L}\\p{N}_'']+'))) AS word FROM documents)
GROUP BY word
"""


def most_used_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent lower-cased word."""
    return ops.most_used_word(documents(spark, data_dir))


MOST_USED_WORD_SQL = """
SELECT word, "count" FROM (
  SELECT word, count(*) AS "count"
  FROM (SELECT lower(unnest(regexp_extract_all(text, '[\\p{L}\\p{N}_'']+'))) AS word FROM documents)
  GROUP BY word
) ORDER BY "count" DESC, word DESC LIMIT 1
"""


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per space-separated token over all lines."""
    return ops.document_word_count(documents(spark, data_dir))


RUNNING_WORD_COUNT_SQL = DOCUMENT_LINES_SQL + """
SELECT word, count(*) AS "count"
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM lines)
GROUP BY word
"""
