"""Recall of shared paragraphs against comparing all pairs."""

import random

from tidewater.llm import passage_dedup


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_near_equal_paragraphs_are_found_at_least_nine_times_in_ten(spark):
    """Paragraphs of 35 to 60 words with up to three changed ones, each in a document of its own."""
    rng = random.Random(9)
    texts = []
    for _ in range(60):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(35, 60))]
        for changes in (0, 1, 1, 2, 3):
            copy = list(words)
            for at in rng.choices([0, 1, 2, 10, -1, -2], k=changes):
                copy[at] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    alike = {i for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and len(a & b) >= 0.8 * len(a | b)}
    got = passage_dedup.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id for r in got.collect()}
    assert found <= alike and len(found) >= 0.9 * len(alike)
