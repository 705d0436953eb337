"""Components, threads, call graphs, related tags and counts during intervals against plain versions."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from tidewater.operators import graphs, intervals, metrics, posts, threads, traces
from tidewater.sources import post_table
from tidewater.sources.stores import Store

START = datetime(2022, 3, 7)


def plain_threads(replies):
    """Thread by thread: spread over links from each post until nothing is new."""
    near = {}
    for a, b in replies:
        near.setdefault(a, set())
        if b:
            near[a].add(b)
            near.setdefault(b, set()).add(a)
    ids, out = {a for a, _ in replies}, []
    for start in ids:
        seen, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((start, min(seen, key=lambda s: s.encode()), len(seen & ids)))
    return sorted(out)


def test_threads_of_chains_circles_and_missing_parents(spark):
    rng = random.Random(1)
    chain = [f"c{i}" for i in rng.sample(range(1000), 300)]
    replies = [*zip(chain, [*chain[1:], "gone"], strict=True), ("a", "b"), ("b", "é"), ("é", "a"), ("self", "self"),
               ("x", "missing"), ("y", "missing"), ("x", "missing"), ("y", "other"), ("alone", None)]
    replies += [(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(40)]
    got = threads.discussion_threads(spark.createDataFrame(replies, "id string, parent string"))
    assert sorted(map(tuple, got.collect())) == plain_threads(replies)
    assert threads.discussion_threads(spark.createDataFrame([], "id string, parent string")).count() == 0


def test_totals_during_intervals(spark):
    rng = random.Random(2)
    time = lambda: START + timedelta(minutes=rng.randrange(0, 600, 20))
    events = [(rng.choice(["a", "A", "b", None]), rng.choice([time(), time(), None]), rng.randrange(3)) for _ in range(300)]
    spans = [(i, rng.choice(["a", "A", "b", "none", None]), time(), rng.choice([time(), None])) for i in range(80)]
    got = intervals.totals_during(spark.createDataFrame(spans, "i int, k string, starts_at timestamp, ends_at timestamp"),
                                  spark.createDataFrame(events, "k string, time timestamp, n int"), "k", ["n"])
    expected = [(*s, sum(n for k, t, n in events if k and k == s[1] and t and s[2] <= t and (s[3] is None or t < s[3]))) for s in spans]
    assert sorted(map(tuple, got.collect())) == expected
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" not in plan  # no interval is paired with an event


def test_call_graph_of_a_huge_trace(spark):
    rng = random.Random(3)
    rows = [("t0" if i % 3 else f"t{i % 7}", f"s{i}", f"s{rng.randrange(400)}" if i else None, rng.choice(["a", "b", "c", None]),
             rng.choice(["OK", "ERROR", None])) for i in range(400)]
    by_id = {(t, s): (p, service, status) for t, s, p, service, status in rows}
    calls = [(by_id[t, p][1], service, status, t) for (t, s), (p, service, status) in by_id.items() if (t, p) in by_id]
    calls = [c for c in calls if c[0] and c[1] and c[0] != c[1]]
    expected = sorted((a, b, sum(c[:2] == (a, b) for c in calls), sum(c[:3] == (a, b, "ERROR") for c in calls),
                       len({c[3] for c in calls if c[:2] == (a, b)})) for a, b in {c[:2] for c in calls})
    spans = spark.createDataFrame(rows + rows[:50], "trace_id string, span_id string, parent_span_id string, service string, status_code string")
    assert sorted(map(tuple, traces.service_call_graph(spans).collect())) == expected


def test_related_tags_of_long_posts(spark):
    rng = random.Random(4)
    tags = [f"t{i}" for i in range(350)]
    rows = [rng.sample(tags, n) * 2 for n in (1, 2, 5, 99, 100, 101, 250, 350)] + [None, [], [None, "t1"], ["t1", "T1", None]]
    together = Counter(p for r in rows for p in combinations(sorted({t for t in r or [] if t}), 2))
    single = Counter(t for r in rows for t in {t for t in r or [] if t})
    got = posts.related_hashtags(spark.createDataFrame([(r,) for r in rows], "hashtags array<string>"))
    assert {(r.hashtag_a, r.hashtag_b): (r.posts, round(r.similarity, 9)) for r in got.collect()} == {
        (a, b): (n, round(n / (single[a] + single[b] - n), 9)) for (a, b), n in together.items()}


def test_store_deletes_only_expired_rows(spark):
    rows = [(i, f"{i % 4}/é =x" if i % 5 else None) for i in range(100)]
    store = Store.fill(spark.createDataFrame(rows, "i int, part string").repartition(3), "part", "test-store")
    expired = lambda: store.read().selectExpr("*", "part LIKE '1%' OR i < 50 AND part LIKE '2%' OR if(part IS NULL, NULL, false) AS expired")
    gone = [r for r in rows if r[1] and (r[1][0] == "1" or r[0] < 50 and r[1][0] == "2")]
    assert store.delete(expired()) == (100, len(gone))
    assert sorted(map(str, map(tuple, store.read().collect()))) == sorted(str(r) for r in rows if r not in gone)
    assert store.delete(expired()) == (100 - len(gone), 0)


def test_uncovered_parts_and_latest_values(spark):
    rng = random.Random(6)
    rows = []
    for i in range(200):
        start = START + timedelta(minutes=rng.randrange(0, 2880, 10))
        rows.append((rng.choice("ab"), start, start + timedelta(minutes=rng.randrange(10, 200, 10))))
    schema = "k string, starts_at timestamp, ends_at timestamp"
    parts = [r.asDict() for r in intervals.uncovered(spark.createDataFrame(rows, schema), ["k"]).collect()]
    for key in "ab":
        minutes = lambda found: [s + timedelta(minutes=m) for k, s, e in found if k == key for m in range(0, int((e - s).total_seconds() // 60), 10)]
        cut = minutes([(p["k"], p["starts_at"], p["ends_at"]) for p in parts])
        assert len(cut) == len(set(cut)) and set(cut) == set(minutes(rows))
        assert sum(p["opens"] for p in parts if p["k"] == key) == sum(m - timedelta(minutes=10) not in set(cut) for m in set(cut))


def test_metric_alerts_of_long_and_short_runs(spark):
    rng = random.Random(7)
    series = {name: [(START + timedelta(seconds=15 * i), value) for i, value in enumerate(values)] for name, values in {
        "m{a}": [1.0, 9.0] + [8.0] * 900 + [2.0, 9.0, 1.0], "m": [9.0] * 3, "mm": [9.0] * 9,
        "m{b}": [rng.choice([9.0, 9.0, 8.0, 1.0, None, float("nan")]) for _ in range(700)]}.items()}
    expected = []
    for name, samples in series.items():
        run = []
        for time, value in [s for s in samples if s[1] is not None and s[1] == s[1]] + [(None, 0.0)]:
            if value > 5:
                run.append((time, value))
                continue
            late = [t for t, _ in run if t >= run[0][0] + timedelta(seconds=30)]
            if late and name != "mm":
                expected.append(("high", name, late[0], time, max(v for _, v in run)))
            run = []
    rows = [(name, *s) for name, samples in series.items() for s in samples]
    got = metrics.metric_alerts(spark.createDataFrame(rows + rows[::3], "series string, ts timestamp, value double").repartition(5),
                                (metrics.Threshold("high", "m", 5, 30),))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_posts_merge_alike_in_any_order(spark, sf001, scratch):
    pages = spark.read.parquet(f"{sf001}/feed_pages.parquet")
    post_table.merge_pages(pages, f"{scratch}/once")
    for part in (2, 0, 1, 2):
        post_table.merge_pages(pages.where(f"page_id % 3 = {part}"), f"{scratch}/parts")
    post_table.compact(spark, f"{scratch}/parts", f"{scratch}/compact")
    post_table.merge_pages(pages.where("page_id % 5 = 0"), f"{scratch}/compact")
    once, *others = (sorted(map(str, post_table.current_posts(spark, f"{scratch}/{name}").collect())) for name in ("once", "parts", "compact"))
    assert once and all(other == once for other in others)


def test_influence_solves_its_equations(spark):
    rng = random.Random(8)
    names = [f"n{i}" for i in range(40)]
    links = [(rng.choice(names[:30]), "n0" if rng.random() < 0.3 else rng.choice(names)) for _ in range(90)]
    got = dict(map(tuple, graphs.influence(spark.createDataFrame([(n,) for n in names * 2], "node string"),
                                           spark.createDataFrame(links * 2, "a string, b string"), tolerance=1e-3).collect()))
    out = {a: {y for x, y in links if x == a and y != a} for a in names}
    idle = sum(got[a] for a in names if not out[a])
    for b in names:
        assert abs(got[b] - (0.15 + 0.85 * idle) / 40 - 0.85 * sum(got[a] / len(out[a]) for a in names if b in out[a])) < 1e-3
    assert abs(sum(got.values()) - 1) < 1e-9
    assert graphs.influence(spark.createDataFrame([], "node string"), spark.createDataFrame([], "a string, b string")).count() == 0
