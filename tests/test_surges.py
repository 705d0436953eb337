"""Surging hashtags: late posts, withdrawals and restarts."""

import json
import os
import random
from collections import Counter
from datetime import datetime, timedelta

from tests.test_streaming import land, post_message
from tidewater.streaming import surges

DAY = datetime(2022, 3, 10)


def expected(posts):
    """Surges counted hour by hour from made-up (local time, tags) posts."""
    uses = Counter((time.replace(minute=0), tag) for time, tags in posts for tag in tags)
    out = set()
    for (hour, tag), n in uses.items():
        before = sum(uses[hour - timedelta(hours=h), tag] for h in range(1, 25))
        if n > 2 and n > before:
            out.add((hour, tag, n, before))
    return out


def test_late_posts_and_restarts(spark, scratch):
    rng = random.Random(7)
    posts = [(DAY + timedelta(minutes=rng.choice([5, 65, 70, 600, 1505, 1600, 4000])), [rng.choice("aab")] * rng.choice([1, 2]))
             for _ in range(60)]
    source, target, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "checkpoint"))
    for start in range(0, len(posts), 20):
        part = posts[start:start + 20]
        land(spark, [post_message(start + i, time, tags=tags) for i, (time, tags) in enumerate(part)], source)
        surges.surging_hashtags_stream(spark, checkpoint, source, target, every=None, max_files=1).awaitTermination()
        got = {tuple(r) for r in surges.current_surges(spark, target).collect()}
        assert got == expected(posts[:start + 20])


def test_withdrawn_by_a_late_post(spark, scratch):
    source, target, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "checkpoint"))
    land(spark, [post_message(i, DAY + timedelta(hours=20), tags=["x"]) for i in range(3)], source)
    run = lambda: surges.surging_hashtags_stream(spark, checkpoint, source, target, every=None).awaitTermination()
    run()
    assert surges.current_surges(spark, target).count() == 1
    land(spark, [post_message(9 + i, DAY + timedelta(hours=2), tags=["x"]) for i in range(3)], source)
    run()
    left = [tuple(r) for r in surges.current_surges(spark, target).collect()]
    assert left == [(DAY + timedelta(hours=2), "x", 3, 0)]
    withdrawn = [json.loads(r.key) for r in spark.read.parquet(target).where("value IS NULL").collect()]
    assert withdrawn == [{"window_start": "2022-03-10 20:00:00", "hashtag": "x"}]


def test_runs_on_a_trigger_until_stopped(spark, scratch):
    source, target, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "checkpoint"))
    land(spark, [post_message(i, DAY, tags=["x"]) for i in range(3)], source)
    query = surges.surging_hashtags_stream(spark, checkpoint, source, target, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and surges.current_surges(spark, target).count() == 1
    finally:
        query.stop()
