"""Fading hashtag counts of a stream. All posts here are made up for the tests."""

import datetime as dt
import os
import random

import pytest

from batchwise.sources.tables import POSTS_SCHEMA
from batchwise.streaming.trends import FADED_COUNTS_SQL, RECENT_HOURS, USUAL_HOURS, trending_hashtags_job, trending_hashtags_stream_query
from tests.conftest import duck

START = dt.datetime(2026, 3, 2)


def _made_up_posts(n=400):
    rng = random.Random(4)
    for i in range(n):
        hours = rng.uniform(0, 100)
        tags = "".join(f" #t{rng.randrange(5)}" for _ in range(rng.choice([0, 1, 1, 2])))
        yield (int(hours), i % 3, str(i), f"text{tags}", "ann", "Oslo", None, START + dt.timedelta(hours=hours))


def _expected(posts):
    tagged = {(p[1], p[2]): (p[7], set(p[3].split(" #")[1:])) for p in posts}.values()
    now = max(at for at, tags in tagged if tags)
    found = {}
    for at, tags in tagged:
        hours = (now - at).total_seconds() / 3600
        for tag in tags:
            recent, usual = found.get(tag, (0, 0))
            found[tag] = recent + 2 ** (-hours / RECENT_HOURS), usual + 2 ** (-hours / USUAL_HOURS)
    return found


@pytest.mark.parametrize("order", ["by time", "late first"])
def test_faded_counts_do_not_depend_on_arrival(spark, scratch, order):
    posts = sorted(_made_up_posts(), key=lambda p: p[7], reverse=order == "late first")
    source = os.path.join(scratch, "src")
    for a in range(0, 400, 100):
        # Each portion repeats some posts of the one before it.
        rows = spark.createDataFrame(posts[max(0, a - 20) : a + 100], POSTS_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(source)
        found = trending_hashtags_job(spark, source, f"{scratch}/out", f"{scratch}/ck").collect()
        expected = _expected(posts[: a + 100])
        assert {r.hashtag for r in found} == set(expected)
        for r in found:
            assert (r.recent, r.usual) == pytest.approx(expected[r.hashtag])
            assert r.growth == pytest.approx(r.recent * USUAL_HOURS / r.usual / RECENT_HOURS)


def test_faded_counts_equal_the_statement(spark, tiny):
    expected = {r[0]: r[1:] for r in duck(tiny).execute(FADED_COUNTS_SQL).fetchall()}
    found = {r.hashtag: tuple(r)[1:] for r in trending_hashtags_stream_query(spark, tiny).collect()}
    assert set(found) == set(expected)
    for tag, (as_of, *numbers) in found.items():
        assert as_of == expected[tag][0].replace(tzinfo=None) and numbers == pytest.approx(expected[tag][1:])
