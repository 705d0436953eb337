import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import language_id, quality, queries, toxicity

ODD = "doc_id long, text string"
ODD_ROWS = [(1, None), (2, ""), (2, ""), (3, "x" * 200_000), (None, "12 34 !!"), (4, "é")]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"


def right(spark, folder, scores, label):
    rows = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where(F.col(label).isNotNull())
    return {r[label]: r.right for r in rows.groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("right")).collect()}


def test_held_out_quality(spark, folder):
    got = right(spark, folder, queries.quality_scores(spark, folder), "quality")
    assert got[0] > 0.9 and got[1] > 0.95


def test_held_out_toxicity(spark, folder):
    got = right(spark, folder, queries.toxicity_scores(spark, folder), "toxic")
    assert got[0] > 0.98 and got[1] > 0.75


def test_held_out_languages(spark, folder):
    named = queries.document_languages(spark, folder).where("held_out")
    same = named.join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert same > 0.98


def best_reading(gain, token):
    """The likeliest of all readings of a word, one by one: each character stands for a letter, a word break or nothing."""
    choices = []
    for c in re.sub(r"(.)\1{2,}", r"\1\1", token):
        letters = toxicity.LOOKALIKES.get(c, c if "a" <= c <= "z" else "")
        choices.append([*letters, None] if letters else [" ", None] if c in toxicity.GAPS else [" "])
    best = (-np.inf, "")
    for reading in product(*choices):
        value, text, code, allowed = 0.0, "", [0, 0], True
        for c, o, options in zip(re.sub(r"(.)\1{2,}", r"\1\1", token), reading, choices, strict=True):
            if o is None:  # a gap, or a repeat of the letter before
                allowed &= c in toxicity.GAPS or code[1] > 0 and chr(96 + code[1]) in options
            elif o == " ":
                allowed &= c not in toxicity.GAPS or code[1] > 0
                value += gain[code[0]][code[1]][0] - np.log(27) if c in toxicity.GAPS else 0
                text, code = text + o, [code[1], 0]
            else:
                letter = ord(o) - 96
                value += gain[code[0]][code[1]][letter]
                text, code = text + o, [code[1], letter]
        if allowed:
            best = max(best, (value + gain[code[0]][code[1]][0], text))
    return best[1]


def test_restored_words_are_the_likeliest_of_all_readings(spark):
    rng = np.random.default_rng(1)
    restorer = toxicity.Restorer(rng.integers(0, 50, (27, 27, 27)))
    for _ in range(400):
        token = "".join(rng.choice(list("abbl1!3$-. é"), rng.integers(1, 8)))  # made up for the test
        assert restorer.word(token) == best_reading(restorer.gain, token)


def test_disguised_words_are_restored(spark, folder):
    restorer = toxicity.Restorer(toxicity.letter_counts(spark.read.parquet(f"{folder}/documents.parquet").select("text")))
    texts = ["an 1d10t here", "st u p i d x", "so l o s e r.", "a looooser", "c.l.o.w.n", "plain words, 12 or 3rd."]  # made up for the test
    rows, words = restorer.disguised(pa.array(texts))
    assert {(0, "idiot"), (3, "loser"), (4, "clown")} <= set(zip(rows, words, strict=True))
    assert "plain" not in words


def test_spelled_out_and_long_words_are_restored(spark, folder):
    restorer = toxicity.Restorer(toxicity.letter_counts(spark.read.parquet(f"{folder}/documents.parquet").select("text")))
    texts = ["such a f o o l", "s t u p i d  l o s e r", "s t u" + " u" * 60 + " p i d", "st" + "u" * 60 + "pid", "d u m b."]  # made up for the test
    found = {(row, part) for row, words in zip(*restorer.disguised(pa.array(texts)), strict=True) for part in words.split()}
    assert {(0, "fool"), (1, "stupid"), (1, "loser"), (2, "stupid"), (3, "stupid"), (4, "dumb")} <= found


def test_signs_at_the_end_and_doubled_letters_are_restored(spark, folder):
    restorer = toxicity.Restorer(toxicity.letter_counts(spark.read.parquet(f"{folder}/documents.parquet").select("text")))
    texts = ["a$$", "a55", "hell0", "stuupid", "done!"]  # made up for the test
    found = set(zip(*restorer.disguised(pa.array(texts)), strict=True))
    assert {(0, "ass"), (1, "ass"), (2, "hello"), (3, "stupid")} <= found and all(row < 4 for row, _ in found)


def test_odd_texts_are_scored(spark):
    docs = spark.createDataFrame(ODD_ROWS, ODD).selectExpr("*", "1 AS score")
    none = spark.createDataFrame([], "text string, label string")
    restorer = toxicity.Restorer(np.zeros((27, 27, 27)))
    for scored in (quality.score(docs, quality.fit(none)), toxicity.score(docs, toxicity.fit(none, restorer), restorer)):
        assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == len(ODD_ROWS)
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit(none)).collect()} == {"und"}
    sample = spark.createDataFrame([("the of and", "en"), ("der die das", "de")] * 20, "text string, label string")
    named = language_id.identify(docs, language_id.fit(sample)).collect()
    assert [r.lang_pred == "und" for r in named] == [True, True, True, False, True, False]


def test_attention_gradients(spark):
    rng = np.random.default_rng(0)
    model, owner, x, y = quality.QualityModel(), np.array([0, 0, 1, 2, 2, 2]), rng.random((6, quality.FEATURES)), np.array([1.0, 0, 1])
    loss = lambda: -np.log(np.where(y == 1, p := model.forward(owner, x, 3)[0], 1 - p)).mean()
    for name, slope in model.gradients(owner, x, y, np.ones(3)).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - slope[at]) < 1e-6
        model.weights[name][at] += 1e-5
