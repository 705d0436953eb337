"""Judge URLs by rules on hosts and paths.

A rule such as ``example.org/en/`` fits the host, its subdomains and every path
that starts with the rule's. Each URL is expanded into the rules that could fit
it, which are then looked up by a short hash and confirmed by a full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import free_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH_PREFIX = 8  # hex digits joined on before whole digests are compared


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The rows of pages with host, path, rule and verdict.

    ``rules`` has host, path and verdict ('allow' or 'block'). The longest rule
    that fits decides; of equally long ones the one with the longer host, and
    of equal ones a block. Where none fits, rule is null and verdict is
    ``default``. A null or malformed URL has an empty host and path. The
    columns host, path, rule and verdict of pages are replaced.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("says"))
    lengths = rules.agg(F.sort_array(F.collect_set(F.char_length("rule_path")))).first()[0]
    rules = rules.withColumn("digest", F.sha2(F.concat("rule_host", "rule_path"), 256)) \
        .withColumn("short", F.substring("digest", 1, HASH_PREFIX))
    placed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.char_length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    expanded = (placed.select("host", "path").distinct()
                .select("host", "path", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
                .select("host", "path", "suffix", F.explode("starts").alias("start"))
                .select("host", "path", F.sha2(F.concat("suffix", "start"), 256).alias("full"))
                .withColumn("short", F.substring("full", 1, HASH_PREFIX)))
    rank = F.struct((F.char_length("rule_host") + F.char_length("rule_path")).alias("length"),
                    F.char_length("rule_host").alias("host_length"), F.col("says").alias("verdict"),
                    F.concat("rule_host", "rule_path").alias("rule"))
    found = free_name(pages, "best")
    best = (expanded.join(rules, "short").where("full = digest").groupBy("host", "path").agg(F.max(rank).alias(found)))
    return placed.join(best, ["host", "path"], "left").select(
        *[placed[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path",
        F.col(f"{found}.rule").alias("rule"), F.coalesce(f"{found}.verdict", F.lit(default)).alias("verdict"))
