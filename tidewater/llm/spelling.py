"""Group words that are spelled almost alike under their most frequent form.

One inserted, deleted or replaced letter changes a word's letters, taken as a
multiset, in at most two places. So of four parts of the alphabet at least two
hold the same letters in both words. Words are joined on each choice of two
parts, together with the half of the word that the change left alone, and then
compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored

PARTS = 4
CHANGES = 2  # places in which the letters of two near words can differ
MIN_LENGTH = 5
MIN_COUNT = 3


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of at least MIN_LENGTH Latin letters, with A-Z lower-cased. A null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}"), F.lit(0))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower)


def signatures(words: DataFrame) -> DataFrame:
    """(key, word, n): keys of which two words that differ by one letter share at least one."""
    letters = F.split("word", "")
    part = lambda p: F.array_join(F.array_sort(F.filter(letters, lambda c: F.pmod(F.xxhash64(c), F.lit(PARTS)) == p)), "")
    # A word of the same length or longer by one leaves one of the first two halves alone, a shorter one one of the others.
    halves = F.array_distinct(F.array(*[
        F.concat(F.lit(side), half) for shorter in (0, 1) for side, half in (
            ("<", F.expr(f"left(word, (char_length(word) - {shorter}) DIV 2)")),
            (">", F.expr(f"right(word, (char_length(word) - {shorter} + 1) DIV 2)")))]))
    cut = words.select("word", "n", halves.alias("halves"), *[part(p).alias(f"part{p}") for p in range(PARTS)])

    def keys(same: tuple[int, ...]) -> Column:
        return F.transform("halves", lambda half: F.xxhash64(F.lit(str(same)), *[f"part{p}" for p in same], half))

    choices = combinations(range(PARTS), PARTS - CHANGES)
    return cut.select(F.explode(F.flatten(F.array(*map(keys, choices)))).alias("key"), "word", "n")


def differ_by_one(a: str, b: str) -> Column:
    """Whether two words differ by exactly one inserted, deleted or replaced letter.

    Long words first lose, half by half, what they have in common at either
    end, so the time is in proportion to their length.
    """
    short, long = (F.when((F.char_length(a) <= F.char_length(b)) == first, F.col(a)).otherwise(F.col(b)) for first in (True, False))
    left = lambda word, n: F.substring(word, F.lit(1), n)
    right = lambda word, n: F.substring(word, F.char_length(word) - n + 1, n)

    def halved(pair: Column, _: Column) -> Column:
        x, y = pair["x"], pair["y"]
        half = F.floor(F.char_length(x) / 2).cast("int")
        rest = F.char_length(x) - half
        cut = F.when(left(x, half) == left(y, half), F.struct(right(x, rest).alias("x"), right(y, F.char_length(y) - half).alias("y")))
        cut = cut.when(right(x, rest) == right(y, rest), F.struct(left(x, half).alias("x"), left(y, F.char_length(y) - rest).alias("y")))
        return F.when(F.char_length(x) < 32, pair).otherwise(cut)

    rounds = F.sequence(F.lit(1), F.ceil(F.log2(F.char_length(a))))
    ends = F.aggregate(rounds, F.struct(short.alias("x"), long.alias("y")), halved, lambda pair: F.levenshtein(pair["x"], pair["y"], 1) == 1)
    return F.when(F.char_length(a) < 32, F.levenshtein(a, b, 1) == 1).otherwise(F.coalesce(ends, F.lit(False)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every pair of words that differ by one letter, in both orders."""
    keys = signatures(words)
    other = keys.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = keys.join(other, "key").where((F.col("word") < F.col("near")) & differ_by_one("word", "near")).drop("key").distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that starts at each word of (word, form) ends.

    A form is at least twice as frequent as its word, so no chain is a circle.
    Each round doubles the length of the chains that are done.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", "root", "next"), "roots")
        if moved.where("next IS NOT NULL").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def variants(occurrences: DataFrame) -> DataFrame:
    """Each frequent word with its near words and the form it belongs to.

    ``occurrences`` has one row per use of a ``word``. Words of fewer than
    MIN_LENGTH letters or MIN_COUNT uses are left out, nulls too. Per word: form
    (its most frequent near word, the first in code-point order among equals,
    if used at least twice as often as the word itself; else null), root (the
    last form reached from form to form, or the word itself), n (uses), n_near
    (number of near words) and form_n (the form's uses).
    """
    counts = (occurrences.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") >= MIN_COUNT))
    counts = stored(counts, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    used = -F.col("best.less") >= 2 * F.col("n")
    near = stored(near.select("word", "n_near", F.when(used, F.col("best.near")).alias("form"),
                              F.when(used, -F.col("best.less")).alias("form_n")), "near-words")
    roots = last_forms(near.where("form IS NOT NULL"))
    return (counts.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form_n"))
