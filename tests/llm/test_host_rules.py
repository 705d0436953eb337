import re
from collections import Counter

import pytest

from tidewater.llm import host_rules

ROWS = [
    (1, "a", "one two three " * 9),
    (2, "a", " ".join(f"w{i}" for i in range(40))),
    (3, "b", "line one\nline one\n \n \nother # * é x"),
    (4, None, " ".join(f"ü{i}" for i in range(25))),
    (5, "b", None),
    (6, "b", ""),
    (6, "b", ""),
    (None, "c", "\n".join(["same words in every line of this text here"] * 4)),
    (8, "d", "x" * 100_000 + " " + " ".join(f"v{i}" for i in range(30))),
]


def slow_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    hit = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(hit)


def test_metrics_equal_a_plain_count(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, source string, text string")
    got = host_rules.judge(docs).select("text", "verdict.*").collect()
    assert len(got) == len(ROWS)
    for r in got:
        assert tuple(r[m] for m in host_rules.METRICS) == slow_metrics(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_a_failing_host_takes_its_documents_with_it(spark):
    good = " ".join(f"w{i}" for i in range(40))
    rows = [("spam", "short")] * 95 + [("spam", good)] * 5 + [(f"h{i % 9}", good) for i in range(90)] + [(None, good)]
    docs = spark.createDataFrame(rows, "source string, text string").selectExpr("*", "1 AS n_words", "'x' AS host", "0 AS host_rate")
    kept = [(r.source, r.n_words) for r in host_rules.judge(docs).where("verdict.kept").collect()]
    assert len(kept) == 91 and ("spam", 1) not in kept and (None, 1) in kept


def test_small_hosts_are_shrunk_towards_the_rest(spark):
    rows = [("one", True)] + [(f"h{i % 5}", i % 20 == 0) for i in range(500)]
    rates = dict(host_rules.host_failure_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect())
    assert rates["one"] < 1 and rates["h1"] < 0.1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert host_rules.judge(docs).count() == 0


@pytest.mark.parametrize("text", ["", " \n ", None])
def test_texts_without_words_fail(spark, text):
    docs = spark.createDataFrame([(1, "a", text)], "doc_id long, source string, text string")
    assert host_rules.judge(docs).first().verdict.kept is False
