import random
import re

from tidewater.llm import decontaminate


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def slow(text, items):
    w, hit, found = words(text), set(), set()
    for item, t in items:
        v = words(t)
        for window in {tuple(v[i:i + 10]) for i in range(max(1, len(v) - 9))} - {()}:
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["The", "of,", "a", "Ünd", "x9", "cat", "dog"]) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([25, 12, 10, 9, 3, 30, 11])] + [(7, None), (8, ""), (2, some(14)), (100, "...")]
    docs = [(i, some(rng.randint(0, 60))) for i in range(40)]
    docs += [(50, "pre " + items[0][1] + " post"), (51, items[3][1].upper()), (51, items[3][1].upper()), (None, items[5][1]),
             (52, None), (53, ""), (54, (items[1][1] + " zzz ") * 300)]
    got = decontaminate.find_items(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS word", "2 AS items"),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 AS doc_id")).collect()
    expected = [(i, *slow(t, items)) for i, t in docs]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.find_items(docs, none).collect()] == [(1, 2, 0, [])]
    assert decontaminate.find_items(docs.limit(0), docs.selectExpr("doc_id AS item_id", "text")).count() == 0
