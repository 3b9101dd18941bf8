"""Sessions that close in a running stream. All posts here are made up for the tests."""

import datetime as dt
import glob
import os
import random

from batchwise.plans.sessions import actor_sessions
from batchwise.sources.tables import POSTS_SCHEMA
from batchwise.streaming.sessions import CLOSED_SESSIONS_SQL, closed_sessions_job, closed_sessions_query
from tests.conftest import duck
from tests.helpers import bag

START = dt.datetime(2026, 3, 2)


def _post(number, minutes, actor):
    return (0, 0, str(number), "hello", actor, "Oslo", None, START + dt.timedelta(minutes=minutes))


def test_sessions_close_over_several_starts_and_equal_those_of_the_table(spark, scratch):
    rng, source = random.Random(2), os.path.join(scratch, "src")
    posts = [_post(i, rng.uniform(0, 3000), rng.choice(["ann", "bob", None])) for i in range(250)]
    posts += [_post(900, 100, "cy"), _post(901, 129.99, "cy"), _post(902, 159.99, "cy")]
    posts.sort(key=lambda p: p[7])
    # Neighbouring posts change places, so that some are late, and each portion repeats a few.
    for i in range(0, len(posts) - 8, 5):
        posts[i], posts[i + 7] = posts[i + 7], posts[i]
    sizes = []
    for a in range(0, len(posts), 90):
        rows = spark.createDataFrame(posts[max(0, a - 5) : a + 90], POSTS_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(source)
        sizes.append(closed_sessions_job(spark, source, f"{scratch}/out", f"{scratch}/ck", delay="4 hours").count())
    assert 0 < sizes[0] < sizes[1] < sizes[2]
    # A much later post shows that all others are over.
    spark.createDataFrame([_post(999, 9000, "dee")], POSTS_SCHEMA).write.mode("append").parquet(source)
    found = closed_sessions_job(spark, source, f"{scratch}/out", f"{scratch}/ck", delay="4 hours")
    expected = actor_sessions(spark.createDataFrame(posts, POSTS_SCHEMA))
    columns = ["actor", "started_at", "ended_at", "posts"]
    assert bag(found.select(columns).collect()) == bag(expected.select(columns).collect())


def test_only_changes_of_the_state_are_saved(spark, scratch):
    spark.createDataFrame([_post(1, 0, "ann"), _post(2, 9000, "bob")], POSTS_SCHEMA).write.parquet(f"{scratch}/src")
    assert closed_sessions_job(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck").count() == 1
    assert glob.glob(f"{scratch}/ck/state/**/*.changelog", recursive=True)


def test_closed_sessions_equal_the_statement(spark, tiny):
    rows = duck(tiny).execute(CLOSED_SESSIONS_SQL).fetchall()
    expected = [(actor, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for actor, a, b, n in rows]
    assert expected and bag(closed_sessions_query(spark, tiny).collect()) == bag(expected)
