"""Sessions, tag pairs and resolved ids on small posts, and streams that get
late posts or start again. All posts here are made up for the tests."""

import datetime as dt
import os

from batchwise.plans.conform import conform_posts
from batchwise.plans.counts import post_counts, top_locations_per_batch
from batchwise.plans.hashtags import hashtag_pairs
from batchwise.plans.sessions import actor_sessions
from batchwise.sources.tables import ACTORS_SCHEMA, POSTS_SCHEMA, SUBJECTS_SCHEMA
from batchwise.streaming.jobs import hourly_activity_job, post_counts_job, top_locations_job
from tests.helpers import bag

NOON = dt.datetime(2026, 3, 2, 12)


def post(number, minutes=0.0, actor="ann", text="hello", location="Oslo", batch=0):
    at = None if minutes is None else NOON + dt.timedelta(minutes=minutes)
    return (batch, 0, str(number), text, actor, location, None, at)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), POSTS_SCHEMA)


def test_a_pause_of_exactly_the_limit_starts_a_session(spark):
    posts = frame(
        spark, post(1, 0), post(1, 0), post(2, 29.99), post(3, 59.99), post(4, 59.99), post(5, 80),
        post(6, 0, actor=None), post(7, None),
    )
    found = [(r.started_at, r.ended_at, r.posts) for r in actor_sessions(posts).collect()]
    minute = lambda m: NOON + dt.timedelta(minutes=m)
    assert bag(found) == bag([(minute(0), minute(29.99), 2), (minute(59.99), minute(80), 3), (None, None, 1)])


def test_sessions_cross_slot_borders(spark):
    posts = frame(spark, *[post(i, 20 * i) for i in range(12)])
    assert [r.posts for r in actor_sessions(posts).collect()] == [12]


def test_each_pair_of_tags_counts_once_per_post(spark):
    posts = frame(spark, post(1, text="#b #a #b #C"), post(2, text="#a #b"), post(3, text="#a"), post(4, text=None))
    pairs = {(r.hashtag_a, r.hashtag_b): r.posts for r in hashtag_pairs(posts).collect()}
    assert pairs == {("C", "a"): 1, ("C", "b"): 1, ("a", "b"): 2}


def test_spelling_variants_resolve_to_ids(spark):
    actors = spark.createDataFrame([(7, "Ann ", "Oslo", 1.0, NOON), (3, "ANN", "Rome", 1.0, NOON)], ACTORS_SCHEMA)
    subjects = spark.createDataFrame([(9, "Tea", NOON), (4, "tea", NOON), (5, "code", NOON)], SUBJECTS_SCHEMA)
    posts = frame(
        spark, post(1, actor="\tann", text="#TEA #tea", location=" OSLO"), post(1, actor="\tann", text="#TEA #tea", location=" OSLO"),
        post(2, actor="bob", text=None, location=None), post(3, actor=None, text="#unknown"),
    )
    rows = {r.id: (r.actor_id, r.location_key, r.subject_ids) for r in conform_posts(posts, actors, subjects).collect()}
    assert rows == {"1": (3, "oslo", [4, 9]), "2": (None, None, []), "3": (None, "oslo", [])}


def test_late_posts_correct_their_hour_and_ranking(spark, scratch):
    src = os.path.join(scratch, "src")
    arrivals = [
        frame(spark, post(1, 0), post(2, 59.99, actor="bob"), post(3, 60)),
        frame(spark, post(4, 90, location="Rome", batch=1), post(3, 60)),
        frame(spark, post(5, 1, location="Rome"), post(6, 2, location="Rome"), post(7, 3, location="Rome")),
    ]
    for posts in arrivals:
        posts.coalesce(1).write.mode("append").parquet(src)
        hours = hourly_activity_job(spark, src, f"{scratch}/hours", f"{scratch}/hours-ck")
        top = top_locations_job(spark, src, f"{scratch}/top", f"{scratch}/top-ck", n=1)
    one = NOON + dt.timedelta(hours=1)
    assert bag(hours.collect()) == bag(
        [(NOON, "Oslo", 2, 2), (NOON, "Rome", 3, 1), (one, "Oslo", 1, 1), (one, "Rome", 1, 1)]
    )
    assert bag(top.collect()) == bag(top_locations_per_batch(spark.read.parquet(src), 1).collect())


def test_row_counts_survive_a_new_checkpoint(spark, scratch):
    src, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    frame(spark, post(1), post(1), post(2, batch=1)).repartition(2).write.parquet(src)
    log = spark.createDataFrame([(0,), (1,), (2,)], "batch_id bigint")
    for run in ("first", "second"):
        counts = post_counts_job(spark, src, f"{scratch}/out", f"{scratch}/{run}", log, state)
    assert bag(counts.collect()) == bag(post_counts(spark.read.parquet(src), log).collect())
