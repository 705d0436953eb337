from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidewater.functions.text import hashtags, integer_or_null, text_lines, words
from tidewater.functions.times import rfc3339_instant, utc_instant


def test_utc_instant_accepts_only_exact_form(spark):
    # Made-up send times, most of them malformed on purpose.
    vals = ["2022-03-10T10:00:00Z", "2022-03-10T10:00:00.123Z", "2022-03-10T10:00:00+03:30",
            "2022-02-30T10:00:00Z", "2022-03-10 10:00:00", None, ""]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(utc_instant(F.col("s"))).collect()]
    assert got == [datetime(2022, 3, 10, 10, 0)] + [None] * 6


def test_rfc3339_with_offsets_and_nanoseconds(spark):
    vals = ["2022-03-07T00:00:01.123456789Z", "2022-03-07T03:30:01+03:30", "2022-03-07T00:00:01Z", "bad", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(rfc3339_instant(F.col("s"))).collect()]
    assert got == [datetime(2022, 3, 7, 0, 0, 1, 123456), datetime(2022, 3, 7, 0, 0, 1),
                   datetime(2022, 3, 7, 0, 0, 1), None, None]


def py_lines(text):
    if not text:
        return []
    body = text[:-2] if text.endswith("\r\n") else text[:-1] if text[-1:] in "\r\n" else text
    import re

    return re.split(r"\r\n|\n|\r", body)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \t\r\n'_#Éé۱ت‌")), max_size=30), min_size=1, max_size=8))
def test_lines_words_and_tags_match_python(spark, texts):
    import re

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(text_lines(F.col("t")).alias("l"), words(F.col("t")).alias("w"), hashtags(F.col("t")).alias("h")).collect()
    for t, r in zip(texts, out):
        assert r.l == py_lines(t)
        assert r.w == [w.lower() for w in re.findall(r"(?:[^\W]|')+", t)]
        assert r.h == re.findall(r"#((?:[^\W])+)", t)


def test_integer_text(spark):
    vals = [" 12", "+3", "-4", "1.0", "n/a", "", None, "12 "]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(integer_or_null(F.col("s"))).collect()] == [12, 3, -4, None, None, None, None, 12]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab \t\r\n  x")), max_size=25)),
                min_size=1, max_size=6))
def test_text_stats_and_token_counts_match_python(spark, texts):
    from collections import Counter

    from tidewater.operators import wordcount as WC

    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    lines = [line for t in texts for line in py_lines(t)]
    s = WC.text_stats(docs).first()
    assert s.chars == sum(len(x) for x in lines)
    assert s.lines == len(lines)
    assert s.words == sum(len(x.split()) for x in lines)
    tokens = Counter(tok for line in lines for tok in line.split(" "))
    assert {r.word: r["count"] for r in WC.document_word_count(docs).collect()} == dict(tokens)
