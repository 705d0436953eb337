"""Connected components and influence from links between ids of any type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_dir, stored


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each linked node with its component's smallest node.

    Alternates two steps until every node has one neighbour, its component's
    smallest: every node's larger neighbours move to its smallest neighbour,
    then every node keeps only its smallest smaller neighbour and hangs the
    others below that one. Each step is a minimum per node, combined before the
    shuffle, and a join; no node's neighbours are ever gathered. Chains of any
    length take a number of rounds that grows with the logarithm of their
    length. ``links`` is read more than once, so pass a stored table. Nulls and
    links of a node to itself are left out.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.where("u > v").join(low, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        lowest = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(lowest, "v").select(F.explode(F.expr(
            "CASE WHEN u = m THEN array(struct(v, m AS u)) ELSE array(struct(u AS v, m AS u)) END")).alias("e"))
            .select("e.v", "e.u").where("v <> u").distinct())
        edges = stored(small, "links")
        roots = edges.unionByName(edges.select(F.col("u").alias("v"), "u")).groupBy("v").agg((F.min("u") < F.max("u")).alias("open"))
        if not roots.agg(F.max("open")).first()[0]:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("root"))


def influence(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Score each distinct ``node`` by who links to it, directly or through others; all scores add up to 1.

    A node passes ``damping`` of its score in equal shares to those it links to
    (a to b), or to all nodes if it links to none; the rest is spread evenly. Up
    to one factor, such a score is the sum of what arrives when every node sends
    out 1 and all pass on their shares again and again. So each step handles only
    what still moves, and ends when that is below ``tolerance`` of the start.
    Repeated links and links of a node to itself count as one and none. Both ends
    of a link must be among the nodes.
    """
    spark = nodes.sparkSession
    links = stored(links.where("a <> b").select("a", "b").distinct(), "influence-links")
    shares = links.join(links.groupBy("a").agg((damping / F.count("*")).alias("share")), "a")
    folder, step = run_dir(spark, "influence"), 0
    moved = nodes.select("node").distinct().withColumn("score", F.lit(1.0))
    schema, start = moved.schema, None
    while True:
        moved.write.parquet(f"{folder}/step={step}")
        moved = spark.read.schema(schema).parquet(f"{folder}/step={step}")
        left = moved.agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        start = left if start is None else start
        if left <= tolerance * start:
            break
        moved = (moved.withColumnRenamed("node", "a").join(shares, "a").groupBy(F.col("b").alias("node"))
                 .agg(F.sum(F.col("score") * F.col("share")).alias("score")))
        step += 1
    sums = spark.read.schema(schema).parquet(folder).groupBy("node").agg(F.sum("score").alias("score"))
    return sums.select("node", (F.col("score") / sums.agg(F.sum("score")).scalar()).alias("score"))
