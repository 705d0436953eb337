"""Access-log, text and record operators on small made-up rows with odd cases."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidewater.operators import records as R
from tidewater.operators import weblog as W
from tidewater.operators import wordcount as WC

# Made-up access-log lines: short, tab-separated, blank, doubled and trailing spaces, bad lengths.
LINES = [
    "2014-01-05 10:00:00 /a 10.0.0.1 1",
    "2014-01-06 10:00:00 /a 10.0.0.1 2",
    "2014-01-07 10:00:00 /b 10.0.0.2 n/a",
    "2014-01-07 10:00:00 /b 10.0.0.2 3.7",
    "2014-01-07 10:00:00 /b 10.0.0.2",
    "2014-01-07 10:00:00 /c 10.0.0.2 -",
    "2014-04-01 10:00:00 /c 10.0.0.2 +8 extra",
    "2014-04-01 10:00:00  /d 10.0.0.2 5",
    "2014-07-01 10:00:00 /c 10.0.0.2 4 ",
    "2014-10-31 10:00:00 /c 10.0.0.2 -2",
    "2013-12-31 10:00:00 /a 10.0.0.1 7",
    "2014-13 10:00:00 /z 10.0.0.1 7",
    "2014-01-07 10:00:00 /x",
    "2014-01-07\t10:00:00\t/x\t1.1.1.1\t3",
    "",
]


def lines_df(spark):
    return spark.createDataFrame([("f.log", line) for line in LINES], "log_file string, line string")


def test_parse_and_rejects(spark):
    df = lines_df(spark)
    recs = W.parse_access_log(df).collect()
    rejects = [r.line for r in W.access_log_rejects(df).collect()]
    assert sorted(rejects) == sorted(["", "2014-01-07 10:00:00 /x", "2014-01-07\t10:00:00\t/x\t1.1.1.1\t3"])
    assert len(recs) == len(LINES) - 3
    by_url = {}
    for r in recs:
        by_url.setdefault(r.url, []).append(r.visit_len)
    assert sorted(by_url["/b"]) == [1, 1, 1]
    assert by_url["/c"] == [1, 8, 4, -2]
    # A doubled space leaves an empty time field and shifts the others.
    assert sorted(by_url[""]) == [1]


def test_visits_and_tops(spark):
    log = W.parse_access_log(lines_df(spark))
    assert {(r.url, r["count"]) for r in W.page_visits(log).collect()} == {
        ("/a", 2), ("/b", 3), ("/c", 4), ("", 1), ("/z", 1)}
    top = [(r.rank, r.url, r["count"]) for r in W.top_pages(log, "2014", 2).orderBy("rank").collect()]
    assert top == [(1, "/c", 4), (2, "/b", 3)]
    months = {r.month: (r.url, r["count"]) for r in W.top_page_per_month(log).collect()}
    assert months["01"] == ("/b", 3)
    assert months["04"] == ("/c", 1) or months["04"] == ("", 1)


def slow_sessions(rows):
    """Sessions of (ip, time, url) by walking through each visitor's requests."""
    found = []
    for ip in {r[0] for r in rows} - {None}:
        visit = []
        for at, url in [*sorted(((t, u) for i, t, u in rows if i == ip), key=lambda r: (r[0], r[1] or "")), (datetime.max, None)]:
            if visit and at - visit[-1][0] > timedelta(minutes=30):
                urls = [u for _, u in visit]
                found.append((ip, visit[0][0], visit[-1][0], len(visit), len({*urls} - {None}), urls[0], urls[-1]))
                visit = []
            visit.append((at, url))
    return Counter(found)


def session_log(spark, rows):
    return spark.createDataFrame([(i, f"{t:%Y-%m-%d}", f"{t:%H:%M:%S}", u) for i, t, u in rows], "ip string, date string, time string, url string")


def test_sessions_equal_a_walk_through_the_log(spark):
    """Made-up requests: gaps around half an hour, one busy visitor, repeats, null fields, times before 1970."""
    rng, rows = random.Random(5), []
    for ip, n in (("busy", 900), ("a", 60), ("b", 60), (None, 5), ("", 5)):
        at = datetime(1969, 12, 31, 20)
        for _ in range(n):
            at += timedelta(seconds=rng.choice([0, 0, 1, 59, 600, 1799, 1800, 1800, 1801, 3600, 90_000]))
            rows += [(ip, at, rng.choice(["/a", "/b", "/B", "/é", None]))] * rng.choice([1, 1, 2])
    log = session_log(spark, rows).unionByName(spark.createDataFrame(
        [("a", "2014-02-30", "10:00:00", "/x"), ("a", "2014-02-03", "10:00", "/x"), ("a", None, "10:00:00", "/x")],
        "ip string, date string, time string, url string"))
    assert Counter(map(tuple, W.visitor_sessions(log).collect())) == slow_sessions(rows)
    assert W.visitor_sessions(log.limit(0)).count() == 0


def test_sessions_need_few_shuffles(spark):
    """The requests are shuffled once for the sessions' starts and for their pages."""
    log = session_log(spark, [("a", datetime(2014, 1, 1), "/")])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = W.visitor_sessions(log)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("- Exchange hashpartitioning") <= 5 and plan.count("ReusedExchange") == 1


def test_top_page_tie_goes_to_greater_url(spark):
    df = spark.createDataFrame([("f", "2014-02-01 t /a ip 1"), ("f", "2014-02-01 t /b ip 1")], "log_file string, line string")
    got = [(r.month, r.url) for r in W.top_page_per_month(W.parse_access_log(df)).collect()]
    assert got == [("02", "/b")]


def test_avg_visit_length_rounds_half_even(spark):
    rows = [("f", f"2014-01-01 t /u ip {v}") for v in [0] * 7 + [1]]
    rows += [("f", "2012-01-01 t /v ip 2"), ("f", "2012-01-01 t /w ip -3"), ("f", "2012-01-01 t /w ip 0")]
    df = spark.createDataFrame(rows, "log_file string, line string")
    got = {r.url: r.avg_visit_len for r in W.avg_visit_length(W.parse_access_log(df)).collect()}
    assert got == {"/u": "0.12", "/v": "2.00", "/w": "-1.50"}


def test_quarters(spark):
    log = W.parse_access_log(lines_df(spark))
    got = sorted((r.quarter, r.date) for r in W.bin_by_quarter(log).collect())
    assert ("Q1", "2014-01-05") in got and ("Q2", "2014-04-01") in got
    assert ("Q3", "2014-07-01") in got and ("Q4", "2014-10-31") in got
    # Month text "13" is an integer, so it bins into the last quarter.
    assert ("Q4", "2014-13") in got


def test_write_by_quarter_partitions(spark, scratch):
    binned = W.bin_by_quarter(W.parse_access_log(lines_df(spark)))
    W.write_by_quarter(binned, scratch + "/q")
    import os

    assert sorted(p for p in os.listdir(scratch + "/q") if p.startswith("quarter=")) == [
        "quarter=Q1", "quarter=Q2", "quarter=Q3", "quarter=Q4"]


# Made-up text: blank lines, double spaces, tabs, apostrophes, mixed case, accents, a tie for first.
TEXT = "It's a Dog's  life\r\n\tcafé CAFÉ dog\n\nend\n"


def test_text_stats_and_words(spark):
    docs = spark.createDataFrame([(TEXT,), (None,), ("",), ("\n",)], "text string")
    s = WC.text_stats(docs).first()
    assert (s.chars, s.words, s.lines) == (len("It's a Dog's  life") + len("\tcafé CAFÉ dog") + 0 + 3, 8, 5)
    freq = {r.word: r["count"] for r in WC.word_frequencies(docs).collect()}
    assert freq["café"] == 2 and freq["it's"] == 1 and freq["dog's"] == 1 and freq["dog"] == 1
    top = WC.most_used_word(docs).first()
    assert (top.word, top["count"]) == ("café", 2)


def test_most_used_word_none(spark):
    docs = spark.createDataFrame([("",), (None,), ("  \n",)], "text string")
    assert WC.most_used_word(docs).count() == 0


def test_crime_aggregates(spark):
    # Made-up crime records: text counts with spaces, fractions, junk and nulls.
    rows = [("B", "Theft", " 9", "2016"), ("B", "Theft", "14", "2016"), ("b ", "Theft", "1.0", "2016"),
            (None, "Fraud", "n/a", "2016"), ("B", "Fraud", None, "2015"), ("B", None, "5", "2016")]
    df = spark.createDataFrame(rows, "borough string, major_category string, value string, year string")
    mm = {r.major_category: (r["min-convictions"], r["max-convictions"], r.convictions)
          for r in R.min_max_sum(df).collect()}
    assert mm["Theft"] == (9, 14, 23)
    year = {r.major_category: r.convictions for r in R.sum_for_year(df, "2016").collect()}
    assert year == {"Theft": 23, "Fraud": None, None: 5}
    counts = {r.borough: r["count"] for r in R.count_by_key(df).collect()}
    assert counts == {"B": 4, "b ": 1, None: 1}


def test_coordinates_filter(spark):
    rows = [(90.0, 180.0), (0.0, 5.0), (0.0, 0.0), (91.0, 0.0), (None, 1.0), (-90.0, -180.0), (10.0, 180.1)]
    df = spark.createDataFrame(rows, "latitude double, longitude double")
    assert sorted(tuple(r) for r in R.filter_coordinates(df).collect()) == [(-90.0, -180.0), (0.0, 5.0), (90.0, 180.0)]


def test_vehicle_hourly_distinct(spark):
    from datetime import datetime

    t = datetime(2014, 8, 1, 10, 5)
    rows = [(t, "v1", "R1"), (t, "v1", "R1"), (t, "v2", "R1"), (None, "v3", None)]
    df = R.add_report_buckets(spark.createDataFrame(rows, "time_received timestamp, vehicle_id string, route_id string"))
    got = {(r.route_id, r.report_hour): (r.reports, r.vehicles) for r in R.vehicle_hourly_reports(df).collect()}
    assert got == {("R1", "2014-08-01 10:00:00"): (3, 2), (None, None): (1, 1)}


def test_lookup_exact_match_and_default(spark):
    records = spark.createDataFrame([("f", 1, "Ashvale"), ("f", 2, "ASHVALE"), ("f", 3, None), ("f", 4, "Ashvale ")],
                                    "src_file string, line_no int, borough string")
    lookup = spark.createDataFrame([("Ashvale", "North")], "borough string, area string")
    got = {r.line_no: r.area for r in R.borough_areas(records, lookup).collect()}
    assert got == {1: "North", 2: "unknown", 3: "unknown", 4: "unknown"}
    assert F is not None
