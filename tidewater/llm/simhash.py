"""Fingerprints of texts that stay close when a text changes little.

Every distinct word of a text votes on each bit of the fingerprint with the
bits of its hash, longer words with more weight, and the majority sets the bit.
A fingerprint depends on its own text alone. Texts are compared by the share of
equal bits. All fingerprints within a few bits of others are found by joins on
blocks of bits that such a pair must share.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 2  # 64-bit words in a fingerprint
HEAVIEST = 12
RADIUS = 6
BLOCKS = 8
_HALF = 32  # two votes are counted in one 64-bit number
_ONES = (1 << _HALF) | 1


def fingerprints(texts: DataFrame, key: list[str]) -> DataFrame:
    """The ``key`` columns and the ``fingerprint`` of each row's ``text``, as WORDS 64-bit numbers.

    Case and everything but letters and digits are left out. A null text, an
    empty one and one without a word have no bit set. A text may have up to a
    billion letters. Each row needs a key of its own. If ``texts`` is already
    partitioned by columns of the key, nothing is shuffled.
    """
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"))
    terms = texts.select(*key, F.explode(words).alias("_word")).select(
        *key, *[F.xxhash64(F.lit(i), "_word").alias(f"_hash{i}") for i in range(WORDS)],
        F.least(F.char_length("_word"), F.lit(HEAVIEST)).cast("bigint").alias("_weight"))
    places = [(word, shift) for word in range(WORDS) for shift in range(_HALF)]
    votes = terms.groupBy(*key).agg(F.sum("_weight").alias("_total"), *[
        F.sum(F.shiftright(f"_hash{w}", s).bitwiseAND(F.lit(_ONES)) * F.col("_weight")).alias(f"_votes{w}_{s}") for w, s in places])
    # Adding this to both counts of a number sets their bit 30 where more than half of the weight voted.
    room = (F.lit(2**30 - 1) - F.floor(F.col("_total") / 2)) * F.lit(_ONES)
    votes = votes.select("*", room.alias("_room"))
    bits = lambda w, s: F.shiftleft(F.shiftright(F.col(f"_votes{w}_{s}") + F.col("_room"), 30).bitwiseAND(F.lit(_ONES)), s)
    return votes.select(*key, F.array(*[reduce(Column.bitwiseOR, [bits(w, s) for s in range(_HALF)]) for w in range(WORDS)]).alias("fingerprint"))


def as_hex(fingerprint: str | Column) -> Column:
    """A fingerprint in lower-case hex digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.hex(w), 16, "0")), ""))


def distance(a: str, b: str) -> Column:
    """The number of bits in which two fingerprints differ."""
    return reduce(Column.__add__, [F.bit_count(F.col(a)[w].bitwiseXOR(F.col(b)[w])) for w in range(WORDS)])


def likeness(a: str, b: str) -> Column:
    """The share of equal bits, about half for texts without a common word."""
    return 1 - distance(a, b) / (64 * WORDS)


def _tables(fingerprint: str, radius: int, blocks: int) -> Column:
    """One key per choice of blocks that may be equal: the choice and its bits."""
    size = 64 * WORDS // blocks
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = []
    for choice in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << size) - 1) << (size * b) for b in choice)
        parts = [F.col(fingerprint)[w].bitwiseAND(F.lit(signed(mask >> (64 * w) & (2**64 - 1)))) for w in range(WORDS)]
        keys.append(F.xxhash64(F.lit(len(keys)), *parts))
    return F.array(*keys)


def within(queries: DataFrame, prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs (query, fingerprint, distance) of at most ``radius`` different bits.

    Both tables have a column ``fingerprint`` of distinct values. The bits are
    cut into equal blocks. A pair that differs in ``radius`` bits has at least
    ``blocks - radius`` equal blocks, so it meets in the table of that choice.
    Fingerprints without a pair give no row. Null fingerprints are left out.
    Neither side is broadcast: both have many times the rows that Spark expects
    from the size of their files.
    """
    left = queries.select(F.col("fingerprint").alias("query"), F.explode(_tables("fingerprint", radius, blocks)).alias("key"))
    right = prints.select("fingerprint", F.explode(_tables("fingerprint", radius, blocks)).alias("key"))
    return (left.join(right.hint("merge"), "key").select("query", "fingerprint", distance("query", "fingerprint").alias("distance"))
            .where(F.col("distance") <= radius).distinct())
