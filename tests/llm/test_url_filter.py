import random
import re

from tidewater.llm import url_filter

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("a.example.org", "/en/", "allow"),
         ("x", "", "block"), ("x", "", "allow"), (None, "/", "block")]


def slow(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h) + len(p), len(h), v, h + p) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_verdicts_equal_a_plain_search(spark):
    rng = random.Random(2)
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(['', 'a.', 'B.a.', 'not'])}{rng.choice(['example.ORG', 'org', 'x', 'y.x'])}"
            f"{rng.choice(['', '/', '/en/', '/en/12', '/es/a', '/ES/'])}{rng.choice(['', '?q=/en/', '#t://z'])}" for _ in range(200)]
    urls += [None, "", "no scheme/org/", "://org/", "http://", "http://org/" + "p" * 100_000, urls[0], "http://É.org/é\nx"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'q' AS host", "1 AS digest", "2 AS best")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: slow(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
