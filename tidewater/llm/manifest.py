"""A Merkle manifest of a table of documents, with a proof for every document.

Each source's documents form a tree in which a node is the digest of up to
three consecutive nodes below it. The sources' roots form one more tree, so a
single digest stands for the whole table. Only every third level is stored. A
proof makes the levels between anew from the stored nodes of one small aligned
subtree, keeps the siblings on the way up, and drops the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.tables import in_arrow, numbered, stored

FANOUT = 3
STEP = 3  # levels from one stored level to the next
SUBTREE = FANOUT**STEP
STEPS = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))


def document_digest(text: str = "text") -> Column:
    """Hex SHA-256 over doc_id, source, lang, n_chars and the text, each with its length in bytes; ``-`` if null."""
    values = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars", text)]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def climb(digests: list[str], size: int) -> tuple[str, list[list[dict[str, str]]]]:
    """The node over some consecutive nodes of a level of ``size`` nodes, and each one's siblings on the way there.

    It lies STEP levels higher, or at the tree's root if that comes first. A
    step holds the digests to the left and to the right of the path.
    """
    below = [[i] for i in range(len(digests))]
    steps: list[list[dict[str, str]]] = [[] for _ in digests]
    for _ in range(STEP):
        if size == 1:
            break
        runs = range(0, len(digests), FANOUT)
        for at in runs:
            run = digests[at:at + FANOUT]
            for i in range(len(run)):
                step = {"left": "".join(run[:i]), "right": "".join(run[i + 1:])}
                for leaf in below[at + i]:
                    steps[leaf].append(step)
        below = [sum(below[at:at + FANOUT], []) for at in runs]
        digests = [hashlib.sha256("".join(digests[at:at + FANOUT]).encode()).hexdigest() for at in runs]
        size = -(-size // FANOUT)
    return digests[0], steps


def subtrees(level: DataFrame, proofs: bool) -> DataFrame:
    """Rows (tree, above, of, nodes) of a stored level's aligned subtrees with their ``top`` or their nodes' ``steps``."""
    nodes = F.array_sort(F.collect_list(F.struct("at", *[c for c in level.columns if c not in ("tree", "at", "of")])))
    groups = (level.groupBy("tree", F.expr(f"at DIV {SUBTREE}").alias("above"))
              .agg(F.first("of").alias("of"), nodes.alias("nodes")))
    added = T.StructField("steps", T.ArrayType(STEPS)) if proofs else T.StructField("top", T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                digests = pa.ListArray.from_arrays(part.column("nodes").offsets, part.column("nodes").values.field("digest"))
                found = [climb(d, n)[proofs] for d, n in zip(digests.to_pylist(), part.column("of").to_pylist(), strict=True)]
                kind = pa.list_(pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))) if proofs else pa.string()
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kind)], names=[*part.schema.names, added.name])

    return in_arrow(groups, run, T.StructType([*groups.schema.fields, added]))


def build(leaves: DataFrame, order: list[Column]) -> list[DataFrame]:
    """The stored levels of the trees over (tree, digest, ...), from the leaves to the roots."""
    levels = [stored(numbered(leaves, "tree", order), "leaves")]
    tallest = levels[0].agg(F.max("of")).first()[0] or 1
    while tallest > 1:
        tops = subtrees(levels[-1], proofs=False)
        levels.append(stored(tops.select("tree", F.col("top").alias("digest"), F.col("above").alias("at"),
                                         F.ceil(F.col("of") / SUBTREE).alias("of")), "nodes"))
        tallest = -(-tallest // SUBTREE)
    return levels


def proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``steps``, their siblings up to their root and on along the steps of (tree, steps)."""
    above = above.withColumn("at", F.lit(0).cast("bigint"))
    for level in reversed(levels):
        parents = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("steps").alias("_higher"))
        if level is levels[-1]:
            groups = level.join(parents, F.col("tree").eqNullSafe(F.col("_tree")))
            above = groups.drop("_tree", "_at").withColumnRenamed("_higher", "steps")
            continue
        groups = subtrees(level, proofs=True).join(parents, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("above") == F.col("_at")))
        above = (groups.select("tree", "_higher", F.explode(F.arrays_zip("nodes", "steps")).alias("n"))
                 .select("tree", "n.nodes.*", F.concat("n.steps", "_higher").alias("steps")))
        if level is not levels[0]:
            above = stored(above, "proofs")
    return above


def folded(digest: str | Column, steps: str | Column) -> Column:
    """The root that a digest and its siblings lead to."""
    return F.aggregate(steps, F.col(digest) if isinstance(digest, str) else digest,
                       lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def audited(docs: DataFrame, received: str) -> DataFrame:
    """Check received texts against the manifest of the documents they should be.

    ``docs`` has doc_id, source, lang, n_chars, text and the column of received
    texts. Each row gives doc_id, leaf, subroot (its source's root), root,
    steps (its proof), folded_root and verified: whether the received text and
    the proof lead to the root. A source's documents are ordered by doc_id, and
    sources by their bytes, null first. Repeated rows are leaves of their own.
    An empty table gives no rows.
    """
    rows = docs.select("doc_id", F.col("source").alias("tree"), document_digest().alias("digest"), document_digest(received).alias("received"))
    levels = build(stored(rows, "digests"), [F.col("doc_id").asc(), F.col("digest").asc()])
    sources = levels[-1].select(F.lit(0).alias("tree"), "digest", F.col("tree").alias("source"))
    source_levels = build(sources, [F.col("source").asc()])
    whole = proofs(source_levels, source_levels[-1].select("tree", F.array().cast(STEPS).alias("steps")))
    whole = stored(whole.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "steps"), "source-proofs")
    root = source_levels[-1].select(F.col("digest").alias("root"))
    found = proofs(levels, whole.select("tree", "steps"))
    subroots = whole.select(F.col("tree").alias("_tree"), "subroot")
    return (found.join(subroots, F.col("tree").eqNullSafe(F.col("_tree")))
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", root.scalar().alias("root"), "steps",
                    folded("received", "steps").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
