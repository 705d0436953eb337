"""Turn raw documents into packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontaminate, host_rules, jaccard_join, line_dedup, packing
from tidewater.session import prepare, stored

NEAR_COPY = {"k": 5, "percent": 80}  # documents that share so much of their k-word shingles are near copies


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or come from a failing host; null and short texts fail, repeated rows alike."""
    return host_rules.judge(docs, name="_verdict").where("_verdict.kept").drop("_verdict")


def line_runs(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that occur earlier, also within repeated rows; drop documents of which nothing is left.

    Null and empty texts stay as they are.
    """
    cut = line_dedup.without_repeats(docs, removed="_removed")
    kept = cut.where("_removed = 0 OR text RLIKE '[^\\\\s]'").drop("_removed")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies.

    Repeated rows are copies of each other. Different texts under one doc_id are
    judged each by itself. Null and empty texts all stay.
    """
    rows = numbered_rows(docs)
    groups = jaccard_join.linked_components(rows.select(F.col("_row").alias("doc_id"), "text"), **NEAR_COPY)
    return without(rows, groups.where("doc_id <> component_id"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the rows that hold a passage of a benchmark item; null and empty texts hold none."""
    rows = numbered_rows(docs)
    found = decontaminate.find_items(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return without(rows, found.where("n_hit > 0"))


def numbered_rows(docs: DataFrame) -> DataFrame:
    """Rows with a number of their own. Reading a stored table again gives the same numbers."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """Numbered rows but those whose number is a doc_id in ``gone``."""
    return rows.join(gone.select(F.col("doc_id").alias("_row")), "_row", "left_anti").drop("_row")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut each text into sequences of token ids whose lengths are powers of two; a null or empty text has its end id."""
    return packing.sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_runs),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents table, each on the stored result of the one before."""
    docs = prepare(spark).read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
