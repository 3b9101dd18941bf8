"""Reach, retention, panels and repeated posts. All posts here are made up for the tests."""

import datetime as dt

import pytest

from batchwise.plans import audience, repeats
from batchwise.sources.tables import POSTS_SCHEMA, read_table
from tests.conftest import data_dir, duck
from tests.helpers import bag

NOON = dt.datetime(2026, 3, 2, 12)


def _post(number, minutes, actor="ann", text="hi", batch=0):
    return (batch, 0, str(number), text, actor, "Oslo", None, NOON + dt.timedelta(minutes=minutes))


def _naive(rows):
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row) for row in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "query, statement",
    [
        (audience.actor_retention_query, audience.ACTOR_RETENTION_SQL),
        (audience.actor_panel_query, audience.ACTOR_PANEL_SQL),
        (repeats.repeated_posts_query, repeats.REPEATED_POSTS_SQL),
    ],
)
def test_queries_equal_their_statements(spark, scale, query, statement):
    folder = data_dir(scale)
    assert bag(query(spark, folder).collect()) == bag(_naive(duck(folder).execute(statement).fetchall()))


def test_reach_is_estimated_from_summaries_in_any_portions(spark, small):
    exact = {(b, t): n for b, t, n in duck(small).execute(audience.EXACT_HASHTAG_REACH_SQL).fetchall()}
    posts = read_table(spark, small, "posts")
    # Summaries of portions that overlap, as after a replay.
    parts = [posts.where(f"batch_id % 3 {test}") for test in ("< 2", "> 0")]
    summaries = audience.reach_summaries(parts[0]).unionByName(audience.reach_summaries(parts[1])).cache()
    found = {(r.batch_id, r.hashtag): r.authors for r in audience.hashtag_reach(summaries).collect()}
    assert set(found) == set(exact)
    assert all(abs(n - exact[key]) <= 0.05 * exact[key] for key, n in found.items())
    last = max(b for b, _ in exact)
    one_range = {r.hashtag: r.authors for r in audience.reach_between(summaries, last - 23, last).collect()}
    assert one_range == {tag: n for (b, tag), n in found.items() if b == last}


def test_a_larger_panel_keeps_the_smaller_one(spark, small):
    actors = read_table(spark, small, "actors")
    few, many = (audience.actor_panel(actors.repartition(n), k).collect() for n, k in ((1, 3), (7, 9)))
    assert set(few) <= set(many) and len({r.actor_id for r in many}) == len(many)


def test_repeats_within_the_window_and_across_slots(spark):
    posts = [
        _post(1, 0), _post(1, 0), _post(2, 0), _post(3, 59, " ANN"), _post(4, 119, text="\thi "), _post(5, 180),
        _post(6, 181, text="HI"), _post(7, 182, None), _post(8, 182, text=None), _post(9, 183, "bob"),
    ]
    found = repeats.repeated_posts(spark.createDataFrame(posts, POSTS_SCHEMA)).collect()
    minute = lambda at: round((at - NOON).total_seconds() / 60)
    assert {(r.id, minute(r.previous_at)) for r in found} == {("3", 0), ("4", 59)}
