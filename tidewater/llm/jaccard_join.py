"""Link documents whose word shingles overlap, exactly and without all-pairs work.

Two sets that overlap enough can differ in few shingles, so they share a
signature taken from the start of either set in one global order, rare
shingles first. A rare shingle is a signature by itself. Frequent shingles
would bring unrelated documents together, so they count only in pairs and the
prefix is made longer to make up for it.

Documents with equal sets are one node. Signatures also carry a class of set
sizes, as linked sets are of nearly equal size. The few nodes of most
signatures are compared pair by pair. The many nodes of other signatures are
described by how they differ from their group's centre, the shingles that most
of them have. All that are near the centre link to the nearest one, and the rest
link only to nodes with which they share some of the differences. A profile of
64 bytes per set rules out most pairs before whole sets are fetched.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm import hashing
from tidewater.llm.tables import arrow_map, marked, maybe_in, maybe_shared, membership, shared_signatures, stored, summed
from tidewater.operators.graphs import components

SHINGLE = 3
PERCENT = 90
COUNTER_BITS = 18  # shingles share 2**18 counters, which tell the frequent ones
PROFILE_CELLS = 64
FEW = 16  # nodes under one signature that are compared pair by pair
CELLS = 16  # a pair of frequent shingles counts only within a cell; large sets have more cells


def _sets(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows and hashes of the distinct shingles, each row's count and its set's key."""
    rows, values = hashing.shingle_sets(hashing.tokens(column, "space", lower=True), k)
    sizes = np.bincount(rows, minlength=len(column))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashing.mixed(values ^ np.uint64(0x5BF03635)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    keys = hashing.mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
    return rows, values, sizes, keys


def shingle_keys(docs: DataFrame, k: int) -> DataFrame:
    """(doc_id, size, key, profile) of each row; equal sets have equal keys.

    The profile counts the set's shingles in each of 64 cells, as bytes. It is
    null where a count does not fit.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, values, sizes, keys = _sets(batch.column(1), k)
        cells = rows * PROFILE_CELLS + (values % np.uint64(PROFILE_CELLS)).astype(np.int64)
        counts = np.bincount(cells, minlength=len(sizes) * PROFILE_CELLS).reshape(-1, PROFILE_CELLS)
        profiles = [c.tobytes() if fits else None
                    for c, fits in zip(counts.astype(np.uint8), (counts < 256).all(axis=1), strict=True)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes.astype(np.int64)), pa.array(keys.view(np.int64)), pa.array(profiles, pa.binary())],
            names=["doc_id", "size", "key", "profile"])

    return arrow_map(docs, run, "doc_id bigint, size bigint, key bigint, profile binary")


def shingle_counts(texts: DataFrame, k: int) -> np.ndarray:
    """How often the shingles of each counter occur, over all documents."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        _, values, _, _ = _sets(batch.column(0), k)
        return np.bincount((values >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=1 << COUNTER_BITS)

    return summed(texts, count, 1 << COUNTER_BITS)


def _pairs(values: np.ndarray, needed: int, n_cells: int) -> np.ndarray:
    """Pairs of frequent shingles within a cell, from as many as make up for ``needed`` rare ones."""
    cells = (values >> np.uint64(8)).astype(np.int64) % n_cells
    extra = np.ones(len(values), dtype=bool)
    extra[np.unique(cells, return_index=True)[1]] = False
    enough = np.searchsorted(np.cumsum(extra), needed) + 1
    order = np.argsort(cells[:enough], kind="stable")
    values, cells = values[order], cells[order]
    out = []
    for apart in range(1, len(values)):
        same = cells[apart:] == cells[:-apart]
        if not same.any():
            break
        out.append(hashing.mixed(hashing.mixed(values[:-apart][same]) + values[apart:][same]))
    return np.concatenate(out) if out else values[:0]


def _cell_counts(size: int, percent: int) -> set[int]:
    """The numbers of cells for a set of this size: one per power of two among the sizes that it can be linked with.

    Linked sets have one number in common. It grows with the size, so a set has
    signatures in proportion to its size.
    """
    powers = range((size * percent // 100).bit_length(), (size * 100 // percent).bit_length() + 1)
    return {max(CELLS, (1 << power) * (100 - percent) // 200) for power in powers}


def signatures(docs: DataFrame, k: int, percent: int, totals: np.ndarray, wanted: np.ndarray | None) -> DataFrame:
    """(sig, key): the signatures of each document that ``wanted`` lets through; without it, all of them as marked numbers.

    A set of n shingles can miss at most ``slack`` of them in a linked one. A
    prefix is long enough when its rare shingles, and the frequent ones beyond
    the first of each cell, are more than that. Sets too small for this use
    single shingles of either kind, as do those they can be linked with. With
    ``wanted``, each signature that is left is given for the set's size class
    and the next one, so that sets of neighbouring classes meet. ``percent`` is
    at least 70.
    """
    frequent = totals > 2 * max(totals.mean(), 8)
    classes = (100 / percent) ** np.arange(1, 400)
    small = next(n for n in range(1, 10_000) if n - CELLS > n * (100 - percent) // 100)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, values, sizes, keys = _sets(batch.column(0), k)
        counter = (values >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
        order = np.lexsort((values, totals[counter], rows))
        values, rare = values[order], ~frequent[counter[order]]
        first = np.cumsum(sizes) - sizes
        needed = sizes * (100 - percent) // 100 + 1
        alone = (rare | (sizes * percent <= small * 100)[rows]) & (np.arange(len(rows)) - first[rows] < needed[rows])
        n_rare = np.bincount(rows[rare], minlength=len(sizes))
        sigs, owners = [values[alone]], [rows[alone]]
        for row in np.flatnonzero((n_rare < needed) & (sizes >= small)):
            for n_cells in _cell_counts(int(sizes[row]), percent):
                pairs = _pairs(values[first[row] + n_rare[row]:first[row] + sizes[row]], needed[row] - n_rare[row], n_cells)
                sigs.append(pairs)
                owners.append(np.full(len(pairs), row))
        sig, row = np.concatenate(sigs), np.concatenate(owners)
        if wanted is None:
            return marked(sig, keys[row])
        kept = maybe_shared(wanted, sig)
        sig, row = sig[kept], row[kept]
        size_class = np.searchsorted(classes, sizes[row], side="right").astype(np.uint64)
        sig = np.concatenate([hashing.mixed(sig + size_class), hashing.mixed(sig + size_class + np.uint64(1))])
        row = np.concatenate([row, row])
        return pa.RecordBatch.from_arrays(
            [pa.array(sig.view(np.int64)), pa.array(keys[row].view(np.int64))], names=["sig", "key"])

    return arrow_map(docs, run, "marked bigint" if wanted is None else "sig bigint, key bigint")


def sets_of(docs: DataFrame, k: int, holders: DataFrame) -> DataFrame:
    """(key, shingles) of the sets in ``holders`` (key, first) and a few others.

    Only the document ``first`` gives its set, so copies in other tasks do not
    give it again. Rows that repeat a doc_id may do so.
    """
    wanted = membership(holders.select(F.col("key").bitwiseXOR(F.coalesce("first", F.lit(0))).alias("holder")))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, values, sizes, keys = _sets(batch.column(1), k)
        ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
        kept = maybe_in(wanted, keys ^ ids) & (sizes > 0)
        kept[kept] = np.isin(np.arange(kept.sum()), np.unique(keys[kept], return_index=True)[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[kept].view(np.int64)),
             hashing.lists(values[np.repeat(kept, sizes)].view(np.int64), sizes[kept])], names=["key", "shingles"])

    return arrow_map(docs, run, "key bigint, shingles array<bigint>")


def possible(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) that their profiles do not rule out.

    Two sets share at most the smaller count of each cell.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        x, y = batch.column(2), batch.column(3)
        known = np.flatnonzero(x.is_valid().to_numpy(zero_copy_only=False) & y.is_valid().to_numpy(zero_copy_only=False))
        counts = [np.frombuffer(b"".join(c.take(pa.array(known)).to_pylist()), dtype=np.uint8).reshape(-1, PROFILE_CELLS)
                  for c in (x, y)]
        shared = np.minimum(*counts).sum(axis=1, dtype=np.int64)
        total = counts[0].sum(axis=1, dtype=np.int64) + counts[1].sum(axis=1, dtype=np.int64)
        keep = np.ones(batch.num_rows, dtype=bool)
        keep[known] = 100 * shared >= percent * (total - shared)
        return batch.select(["a", "b"]).filter(pa.array(keep))

    left = profiles.select(F.col("key").alias("a"), F.col("profile").alias("x"))
    right = profiles.select(F.col("key").alias("b"), F.col("profile").alias("y"))
    both = pairs.distinct().join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return arrow_map(both, run, "a bigint, b bigint", rows=10_000)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough; equal rows of ``sets`` count once."""
    sets = sets.dropDuplicates(["key"])
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def differences(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """(hub, key, size, parts): how each set of a group differs from the group's centre.

    The centre holds the shingles of more than half of the group's sets, so it
    is at most twice as large as their mean. Sets given more than once weigh more.
    """
    owned = groups.join(sets, "key")
    most = F.col("count") * 2 > F.col("nodes")
    centres = (owned.select("hub", F.explode("shingles").alias("part")).groupBy("hub", "part").count()
               .where(f"count > {FEW // 2}")  # every group has more than FEW sets
               .join(owned.groupBy("hub").agg(F.count("*").alias("nodes")), "hub").where(most)
               .groupBy("hub").agg(F.collect_list("part").alias("centre")))
    centre = F.coalesce("centre", F.array().cast("array<bigint>"))
    parts = F.concat(F.array_except("shingles", centre), F.array_except(centre, "shingles"))
    apart = owned.join(centres, "hub", "left").select("hub", "key", F.size("shingles").alias("size"), parts.alias("parts"))
    return apart.dropDuplicates(["hub", "key"])


def nearest(apart: DataFrame, percent: int) -> DataFrame:
    """(hub, nearest): the set of each group that links to every set near enough to the centre.

    Sets with x and y differences differ in at most x + y shingles. So if two
    sets are linked for that reason alone, each is linked with the set whose
    differences leave most room.
    """
    room = (100 + percent) * F.size("parts") - (100 - percent) * F.col("size")
    return apart.groupBy("hub").agg(F.min(F.struct(room, "key"))["key"].alias("nearest"))


def ranked_parts(apart: DataFrame, percent: int) -> DataFrame:
    """Each set's n differences with their rank ``at``, those rare in the group first."""
    parts = apart.select("hub", "key", "size", "root", "main", F.size("parts").alias("n"), F.explode("parts").alias("part"))
    order = Window.partitionBy("hub", "key").orderBy("count", "part")
    return (parts.join(parts.groupBy("hub", "part").count(), ["hub", "part"])
            .withColumn("at", F.row_number().over(order) - 1).drop("count")
            .where(percent * F.col("at") <= (100 - percent) * F.col("size")))


def sharing_differences(parts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different roots that may be linked, from ranked parts with root and main.

    ``main`` is the root of the group's nearest set. Linked sets of different
    roots share so many differences that one is among the first of both. One of
    the two is outside the main component, which bounds the ranks that count in
    the other, so differences that many sets have seldom take part.
    """
    outside = parts.where("root <> main")
    least = outside.groupBy("hub").agg(F.min("n").alias("least"))
    early = parts.join(least, "hub").where(f"{2 * percent} * at <= {percent} * (n - least) + {100 - percent} * size")
    met = f"{100 + percent} * (2 * {{0}}.at - {{0}}.n + {{1}}.n) <= {100 - percent} * (x.size + y.size)"
    return (outside.alias("x").join(early.alias("y"), ["hub", "part"])
            .where("x.root <> y.root").where(f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)").where(met.format("x", "y")).where(met.format("y", "x"))
            .select(*_ordered("x.key", "y.key")))


def linked_nodes(members: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int,
                 profiles: DataFrame | None = None) -> DataFrame:
    """(node, root) of the sets that are linked with others, from (sig, key).

    Only sets that share a signature can be linked. ``sets`` gives (key,
    shingles) of at least the keys in a table, also repeatedly. ``profiles``
    (key, profile) save fetching sets that are large. ``members`` is read more
    than once, so pass a stored table.
    """
    plausible = lambda pairs: possible(pairs, profiles, percent) if profiles else pairs.distinct()
    members = members.repartition("sig").distinct()  # sizes, and the join with them, use the same shuffle
    sizes = members.groupBy("sig").agg(F.count("*").alias("nodes"), F.min("key").alias("hub")).where("nodes > 1")
    shared = stored(members.join(sizes, "sig"), "shared-signatures")
    few = shared.where(f"nodes <= {FEW}")
    groups = stored(shared.where(f"nodes > {FEW}").select("hub", "key").distinct(), "groups")

    pairs = few.select("sig", F.col("key").alias("a")).join(few.select("sig", F.col("key").alias("b")), "sig").where("a < b")
    near = stored(plausible(pairs.select("a", "b")), "pairs")
    wanted = near.select(F.col("a").alias("key")).union(near.select("b")).union(groups.select("key")).distinct()
    found_sets = stored(sets(wanted), "shingle-sets")
    apart = stored(differences(groups, found_sets), "differences")
    first = nearest(apart, percent)
    central = apart.join(first, "hub").where("key <> nearest").select(*_ordered("key", "nearest"))
    links = stored(verified(near.union(plausible(central)), found_sets, percent), "links")
    roots = components(links)

    root_of = lambda table, key, name: table.join(roots.select(F.col("node").alias(key), F.col("root").alias(name)), key, "left") \
        .withColumn(name, F.coalesce(name, key))
    placed = stored(root_of(apart, "key", "root").join(root_of(first, "nearest", "main"), "hub"), "placed")
    parts = stored(ranked_parts(placed, percent), "difference-parts")
    left = stored(plausible(sharing_differences(parts, percent)), "pairs")
    if left.isEmpty():
        return roots
    ends = left.select(F.col("a").alias("key")).union(left.select("b")).distinct()
    found = stored(verified(left, found_sets.join(ends, "key", "left_semi"), percent), "links")
    return roots if found.isEmpty() else components(links.unionByName(found))


def linked_components(docs: DataFrame, k: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_shingles and component_id.

    Words are parted by ASCII white space, with A-Z lower-cased. Documents link
    when their sets of k-word shingles overlap by ``percent`` of their union; a
    text of fewer than k words is one shingle. component_id is the smallest
    doc_id reachable over links. A null or empty text has no shingles and is
    linked with nothing. Repeated rows are each answered.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    texts = docs.select("text")
    keys = stored(shingle_keys(docs, k), "shingle-keys")
    nodes = keys.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("first"), F.max("profile").alias("profile"))
    totals = shingle_counts(texts, k)
    shared = shared_signatures(signatures(texts, k, percent, totals, None))
    members = stored(signatures(texts, k, percent, totals, shared), "signatures")
    roots = linked_nodes(members, lambda wanted: sets_of(docs, k, nodes.join(wanted, "key").select("key", "first")), percent, nodes)

    nodes = (nodes.join(roots.withColumnRenamed("node", "key"), "key", "left")
             .select("key", "first", F.coalesce("root", "key").alias("root")))
    lowest = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = nodes.join(lowest, "root").select("key", "component_id")
    return keys.join(named, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
