import random
import re
import struct

import xxhash
from pyspark.sql import functions as F

from tidewater.llm import simhash


def slow(text):
    """The fingerprint by counting votes bit by bit."""
    votes = [0] * 128
    for word in dict.fromkeys(re.split(r"[\W_]+", (text or "").lower())):
        weight = min(len(word), 12)
        for i in range(2):
            h = xxhash.xxh64_intdigest(word.encode(), xxhash.xxh64_intdigest(struct.pack("<i", i), 42))
            for b in range(64):
                votes[64 * i + b] += weight if h >> b & 1 else -weight
    return "".join(f"{sum((votes[64 * i + b] > 0) << b for b in range(64)):016x}" for i in range(2))


def test_majority_of_all_votes(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**9)}é" for _ in range(9000)]
    texts = ["", None, "one", "One, one! ONE", "a b", " ".join(words[:40]), " ".join(words), "...", "x" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r.f for r in simhash.fingerprints(docs, ["i"]).orderBy("i").select(simhash.as_hex("fingerprint").alias("f")).collect()]
    assert got == [slow(t) for t in texts]
    assert got[0] == got[1] == got[7] == "0" * 32 and got[2] == got[3]


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(128) for _ in range(40)]
    for p in list(prints):
        for n in (1, 3, 6, 6, 7, 9):
            for b in rng.sample(range(128), n):
                p ^= 1 << b
            prints.append(p)
    prints = sorted({*prints, 0, 2**128 - 1})
    signed = lambda p: [w - 2**64 if w >> 63 else w for w in (p & (2**64 - 1), p >> 64)]
    table = spark.createDataFrame([(signed(p), "x") for p in prints], "fingerprint array<long>, key string")
    asked = table.where(F.col("fingerprint")[0] % 2 == 0)
    expected = sorted((signed(a), signed(b), (a ^ b).bit_count()) for a in prints for b in prints if a % 2 == 0 and (a ^ b).bit_count() <= 6)
    assert sorted(map(tuple, simhash.within(asked, table).collect())) == expected
    assert simhash.within(table.limit(0), table).count() == 0


def test_search_does_not_broadcast_its_tables(spark, scratch):
    spark.createDataFrame([([1, 2],), ([1, 3],)], "fingerprint array<long>").write.parquet(f"{scratch}/prints")
    prints = spark.read.parquet(f"{scratch}/prints")  # Spark expects few rows of so small a file
    found = simhash.within(prints, prints)
    assert found.count() == 4
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_likeness_of_changed_texts(spark):
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(words), " ".join(words[:290] + ["other"]), " ".join(f"else{i}" for i in range(300))]
    prints = simhash.fingerprints(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), ["i"])
    a, b, c = (r.fingerprint for r in prints.orderBy("i").collect())
    row = spark.createDataFrame([(a, b, c)], "a array<long>, b array<long>, c array<long>")
    near, far = row.select(simhash.likeness("a", "b"), simhash.likeness("a", "c")).first()
    assert near > 0.85 and 0.3 < far < 0.7
