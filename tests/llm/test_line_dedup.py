import random

from tidewater.llm import line_dedup


def slow(rows):
    """Runs of three non-empty lines seen before, in order of doc_id and place."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        lines = [(n, line) for n, line in enumerate((text or "").split("\n")) if line]
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(line for _, line in lines[i:i + 3])
            if window in seen:
                gone |= {n for n, _ in lines[i:i + 3]}
            seen.add(window)
        kept = [line for n, line in enumerate((text or "").split("\n")) if n not in gone]
        out[doc] = (None if text is None else "\n".join(kept), len(gone))
    return out


def test_cuts_equal_a_plain_search(spark):
    rng = random.Random(5)
    rows = [(i, "\n".join(rng.choice(["a b", "c", "d  e", "", "é", "f"]) for _ in range(rng.randint(0, 14)))) for i in range(60)]
    rows += [(100, None), (101, "only one line"), (102, "x\ny\nz\n" * 50), (103, "q" * 50_000 + "\nx\ny\nz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "'n' AS cut", "text", "1 AS text_key", "'x' AS n_removed_lines").repartition(4)
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.without_repeats(docs).collect()}
    assert got == slow(rows)
    assert line_dedup.without_repeats(docs.limit(0)).count() == 0


def test_rows_that_repeat_share_one_fate(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (2, "a\nb\nc\nd"), (None, "p\nq\nr"), (3, "p\nq\nr")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in line_dedup.without_repeats(docs).collect())
    assert got == [(0, "p\nq\nr"), (1, "a\nb\nc"), (2, "d"), (2, "d"), (3, "")]


def test_long_passages_of_one_or_two_lines_are_cut(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, half, rest = words("a", 60), words("b", 30), words("c", 25)
    rows = [(1, long), (2, f"own\n{long}\nother"), (3, f"x\n{half}\n\n{rest}\ny"), (4, f"p\n{half}\n\n{rest}\nq"),
            (5, f"r\n{half}\ns"), (6, long), (7, f"{long}\nshort"), (8, f"{long}\nshort")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(docs).collect()}
    assert got == dict(rows) | {2: "own\nother", 4: "p\n\nq", 6: "", 7: "short", 8: ""}
