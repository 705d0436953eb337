"""Ready-made jobs over the documents, pages and benchmark tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    decontaminate,
    host_rules,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    passage_dedup,
    quality,
    samples,
    toxicity,
    url_filter,
)
from tidewater.session import prepare

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether the text and host rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    judged = host_rules.judge(docs).select("doc_id", "verdict.*")
    return judged.select("doc_id", *host_rules.METRICS, "base_failed", "kept", "host_rate")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that lie in passages of benchmark items."""
    found = decontaminate.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the runs of lines that occur earlier in the corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeats(docs)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, by overlap of three-word shingles."""
    return jaccard_join.linked_components(_table(spark, data_dir, "documents"))


def packed_digest(packed: DataFrame) -> DataFrame:
    """Sequences with a checksum in place of their token ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         F.lit(0).cast("bigint").alias("offset"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_digest(packing.sequences(_table(spark, data_dir, "documents")))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share, with the documents where they occur first."""
    return passage_dedup.shared_passages(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    unseen = samples.held_out(5, 0)
    sample = samples.labelled(docs, _table(spark, data_dir, "labels"), "toxic", unseen, toxicity.MAX_SAMPLE)
    restorer = toxicity.Restorer(toxicity.letter_counts(docs.select("text")))
    scored = toxicity.score(docs, toxicity.fit(sample, restorer), restorer)
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the documents outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    named = language_id.identify(docs, language_id.fit(language_id.training_sample(docs)))
    return named.select("doc_id", samples.held_out(5, 0).alias("held_out"), "lang_pred", "score", "trusted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from the labels outside the held-out third."""
    docs = _table(spark, data_dir, "documents")
    unseen = samples.held_out(3, 1)
    sample = samples.labelled(docs, _table(spark, data_dir, "labels"), "quality", unseen, quality.MAX_SAMPLE)
    scored = quality.score(docs, quality.fit(sample))
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
