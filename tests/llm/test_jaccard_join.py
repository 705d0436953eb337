import random

from pyspark.sql import functions as F

from tidewater.llm import jaccard_join


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} - {()}


def slow(rows):
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc)
    return sorted((doc, len(s), min(groups[find(i)])) for i, ((doc, _), s) in enumerate(zip(rows, sets, strict=True)))


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(seed):
    rng = random.Random(seed)
    common = [f"c{i}" for i in range(40)]
    rows = []
    for n in (1, 2, 3, 5, 9, 12, 18, 19, 20, 21, 25, 40, 80, 150, 400):
        base = [rng.choice(common) for _ in range(n)]
        rows += [edited(rng, base, rng.choice([0, 0, 1, 1, 2, 4])) for _ in range(8)]
        rows.append(" ".join([*base, "tail"]))
    group = common * 6
    rows += [edited(rng, group, rng.choice([1, 2, 3, 5])) for _ in range(60)]
    ids = rng.sample(range(1000), len(rows))
    return [*zip(ids, rows, strict=True), (2001, None), (2002, ""), (2003, " \n"), (2004, "one"), (2005, "ONE")]


def test_components_equal_all_pairs(spark):
    for seed in (1,):
        rows = corpus(seed)
        got = jaccard_join.linked_components(
            spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS key", "8 AS size").repartition(5))
        assert sorted(map(tuple, got.collect())) == slow(rows)


def test_many_nodes_under_one_signature(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FEW", 2)
    rows = corpus(4)
    got = jaccard_join.linked_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == slow(rows)


def test_links_far_from_the_centre_of_a_large_group(spark):
    """Copies too far from the centre to link to it still link with their own copies."""
    rng = random.Random(6)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    texts = [edited(rng, base, rng.choice([1, 2, 5, 6])) for _ in range(60)]
    for _ in range(12):
        far = edited(rng, base, 7)
        texts += [far, edited(rng, far.split(), 1), edited(rng, far.split(), 2)]
    rows = list(enumerate(texts))
    expected = slow(rows)
    assert len({c for *_, c in expected}) > 13
    got = jaccard_join.linked_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == expected


def test_frequent_shingles_in_pairs_lose_no_link(spark, monkeypatch):
    rows = corpus(3)
    monkeypatch.setattr(jaccard_join, "shingle_counts",
                        lambda texts, k: jaccard_join.np.r_[[10**6] * 80_000, [0] * (2**18 - 80_000)])
    got = jaccard_join.linked_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == slow(rows)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d")] * 3 + [(0, "A b c d")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.linked_components(docs).collect())) == [(0, 2, 0)] + [(1, 2, 0)] * 3
    assert jaccard_join.linked_components(docs.limit(0)).count() == 0


def test_signatures_grow_in_proportion_to_the_text(spark):
    """Near copies of one text whose shingles are all frequent."""
    rng = random.Random(8)
    counts = []
    for n in (4_000, 32_000):
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        docs = spark.createDataFrame([(edited(rng, base, n // 100),) for _ in range(4)], "text string")
        hot = jaccard_join.np.where(jaccard_join.np.arange(2**18) % 4 == 0, 10**6, 0)
        counts.append(jaccard_join.signatures(docs, 3, 90, hot, None).count())
    assert counts[1] < 12 * counts[0]


def test_each_set_is_given_once_though_its_copies_lie_in_many_tasks(spark):
    docs = spark.createDataFrame([(i, f"a b c d {i % 2}") for i in range(40)] + [(None, "a null id")], "doc_id long, text string").repartition(8)
    holders = jaccard_join.shingle_keys(docs, 3).groupBy("key").agg(F.min("doc_id").alias("first"))
    assert jaccard_join.sets_of(docs, 3, holders).count() == 3
