import random
from collections import Counter

from tidewater.llm import spelling


def near(a, b):
    """Whether a and b differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] + b[i] + a[i + (len(a) == len(b)):] == b for i in range(len(b)))


def slow(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 5).items() if n >= 3}
    best, alike = {}, {}
    for w in counts:  # near words are equal after at most one deletion in each
        for short in {w, *(w[:i] + w[i + 1:] for i in range(len(w)))}:
            alike.setdefault(short, set()).add(w)
    groups = {}
    for words in alike.values():
        for w in words if len(words) > 1 else ():
            groups.setdefault(w, set()).update(words)
    for w, n in counts.items():
        others = sorted((-counts[v], v) for v in groups.get(w, ()) if near(w, v))
        best[w] = (len(others), *(others[0] if others and -others[0][0] >= 2 * n else (None, None)))
    rows = []
    for w, n in counts.items():
        n_near, less, form = best[w]
        root = w
        while best[root][2]:
            root = best[root][2]
        rows.append((w, form, root, n, n_near, -less if form else None))
    return sorted(rows, key=str)


def test_equal_to_comparing_all_pairs(spark):
    rng = random.Random(1)
    words = {"".join(rng.choice("abcdeé") for _ in range(rng.randrange(4, 9))) for _ in range(60)}
    for w in list(words):
        at = rng.randrange(len(w))
        words |= {w[:at] + w[at + 1:], w[:at] + "z" + w[at:], w[:at] + "ö" + w[at + 1:]}
    uses = [w for w in sorted(words) for _ in range(rng.choice([1, 2, 3, 3, 4, 7, 14, 40]))] + [None] * 4 + [""] * 4
    rng.shuffle(uses)
    got = spelling.variants(spark.createDataFrame([(w, 1) for w in uses], "word string, near int"))
    expected = slow(uses)
    assert sorted(map(tuple, got.collect()), key=str) == expected
    assert any(form and root != form for _, form, root, *_ in expected)  # some chain has more than one step


def test_every_single_change_shares_a_key(spark):
    rng = random.Random(2)
    pairs = []
    for n in range(5, 40):
        w = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzß") for _ in range(n))
        pairs += [(w, w[:i] + c + w[i + k:]) for i in range(n) for c, k in (("q", 1), ("q", 0), ("", 1)) if w[i] != "q"]
    words = spark.createDataFrame([(w, 1) for w in {x for p in pairs for x in p}], "word string, n long")
    keys = {}
    for key, word, _ in spelling.signatures(words).collect():
        keys.setdefault(word, set()).add(key)
    assert all(keys[a] & keys[b] for a, b in pairs)


def test_difference_of_long_words(spark):
    rng = random.Random(5)
    pairs = []
    for n in (*range(28, 40), 500):
        w = "".join(rng.choice("abé") for _ in range(n))
        for _ in range(6):
            other = w
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                i = rng.randrange(len(other))
                other = other[:i] + rng.choice(["", "x", "xa"]) + other[i + 1:]
            pairs += [(w, other), (other, w)]
    words = spark.createDataFrame(pairs, "a string, b string")
    assert [r[2] for r in words.select("a", "b", spelling.differ_by_one("a", "b")).collect()] == [near(a, b) for a, b in pairs]


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße STRASSE-Éclair4words four ab"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.word_runs(docs).collect()) == ["strasse", "straße", "words", "Éclair"]


def test_long_words_and_an_empty_table(spark):
    long = "ab" * 50_000
    uses = spark.createDataFrame([(w,) for w in [long] * 8 + [long + "c"] * 3], "word string")
    assert sorted((r.n, r.n_near, r.form == long) for r in spelling.variants(uses).collect()) == [(3, 1, True), (8, 1, False)]
    assert spelling.variants(uses.limit(0)).count() == 0
