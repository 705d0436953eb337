import random

import pyarrow as pa

from tidewater.llm import passage_dedup


def test_planted_passages_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    sentences = lambda n: " ".join(" ".join(word() for _ in range(rng.randint(5, 12))) + "." for _ in range(n))
    passages = [sentences(rng.randint(11, 20)) for _ in range(20)]
    rows, holders = [], {}
    for i in range(200):
        text = sentences(12) + " " + word()
        if i % 2:
            passage = passages[i // 2 % 20]
            if i % 10 == 1:
                passage = passage.replace(passage.split()[-8], word())
            text += " " + passage + " " + sentences(6)
            holders[i] = i // 2 % 20
        rows.append((i, text))
    rows += [(300, None), (301, ""), (302, "a"), (303, "b. " * 9000), (None, sentences(3)), (0, rows[0][1])]
    got = passage_dedup.shared_passages(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS at")).collect()
    found = {r.doc_id for r in got}
    assert found - {303} <= set(holders) and len(found & set(holders)) >= 0.95 * len(holders)
    for r in got:
        assert all(holders.get(d) == holders.get(r.doc_id) for d in r.first_docs)
        words = dict(rows)[r.doc_id].split()
        assert r.n_words >= 30 and r.start + r.n_words <= len(words)


def test_empty_table(spark):
    assert passage_dedup.shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_are_linked_without_a_common_neighbour(spark, monkeypatch):
    """Pairs of near copies within one band, where most are unlike the band's other paragraphs."""
    monkeypatch.setattr(passage_dedup, "_SEEDS", passage_dedup._SEEDS * 0)  # the least shingle alone makes the band
    rng = random.Random(2)
    mark = min((" ".join(f"m{i}x{j}" for j in range(5)) for i in range(1000)), key=least_hash)
    rows = []
    for i in range(30):
        own = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        rows += [(2 * i, f"{mark} {' '.join(own)}"), (2 * i + 1, f"{mark} {' '.join(own[:-1])} e{i}")]
    got = passage_dedup.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.first_docs for r in got} == {i: [i // 2 * 2] for i in range(60)}


def test_short_passages_are_found_amid_other_text(spark):
    """A sentence matches whatever its last word is, and one changed sentence does not part a passage."""
    rng = random.Random(3)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    rows, expected = [], {}
    for i in range(40):
        passage = f"{words(32)}." if i % 2 else f"{words(14)}. {words(12)}\n{words(14)}!"
        changed = passage if i % 2 else passage.replace(passage.split()[20], "changed")
        rows += [(2 * i, f"{words(20)}. {passage} {words(20)}."), (2 * i + 1, f"{words(9)}? {changed} {words(50)}.")]
        expected |= {2 * i: (20, 32 if i % 2 else 40), 2 * i + 1: (9, 32 if i % 2 else 40)}
    rows += [(100 + i, "\n".join(rng.choice(["yes", "no", "so", "on", "off", "up"]) for _ in range(5))) for i in range(9)]
    got = passage_dedup.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.start, r.n_words) for r in got} == expected


def least_hash(text):
    values, _, _ = passage_dedup._keys(passage_dedup.paragraphs(pa.array([text]))[0])
    return int(passage_dedup.hashing.mixed(values).min())


def test_paragraphs_that_no_others_resemble_are_not_kept_on_disk(spark, monkeypatch):
    kept, stored = [], passage_dedup.stored
    monkeypatch.setattr(passage_dedup, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    docs = [(i, " ".join(f"w{i}x{j}." if j % 12 == 0 else f"w{i}x{j}" for j in range(90))) for i in range(5)]
    assert passage_dedup.shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).count() == 0
    assert kept and sum(table.count() for table in kept) == 0
