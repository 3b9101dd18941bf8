import numpy as np
import pytest
from pyspark.sql import functions as F

from batchwise.operators.alias import alias_slots, alias_tables, pick_from_slots, uniform_draw
from batchwise.plans import surprises
from batchwise.plans.surprises import interest_surprises, interest_surprises_query
from batchwise.sources.tables import POSTS_SCHEMA


@pytest.mark.parametrize("weights", [[1.0], [1, 1, 1], [0.7, 0.2, 0.1], [5, 0.001, 3, 0, 9], list(range(1, 400))])
def test_slots_give_every_item_its_exact_share(weights):
    weights = np.array(weights, float)
    share, other = alias_slots(weights)
    total = share.copy()
    np.add.at(total, other, 1 - share)
    assert np.allclose(total / len(weights), weights / weights.sum())


def test_picks_follow_the_weights_and_do_not_depend_on_partitions(spark):
    rows = [(1, 10, 0.5), (1, 10, 0.5), (1, 20, 0.3), (1, 30, 0.2), (2, 7, 4.0), (3, 5, 0.0), (4, 5, None), (None, 5, 1.0)]
    tables = alias_tables(spark.createDataFrame(rows, "grp int, item int, weight double"), "grp", "item", "weight")
    assert sorted(r.grp for r in tables.collect()) == [1, 2]
    facts = spark.range(60_000).withColumn("grp", F.col("id") % 2 + 1)

    def picks(df):
        picked = df.join(tables, "grp").withColumn("item", pick_from_slots(F.col("slots"), uniform_draw(F.col("id"), seed=3)))
        return {(r.grp, r.item): r["count"] for r in picked.groupBy("grp", "item").count().collect()}

    found = picks(facts)
    assert found[2, 7] == 30_000
    assert [found[1, i] / 30_000 for i in (10, 20, 30)] == pytest.approx([0.5, 0.3, 0.2], abs=0.015)
    assert picks(facts.repartition(7)) == found


def test_only_counts_outside_the_range_of_chance_surprise(spark):
    tags = ["tea"] * 200 + ["sea"] * 200  # "even" posts as its interests say, "odd" about one subject only
    posts = [(1, 1, f"e{i}", f"x #{t}", "even") for i, t in enumerate(tags)]
    posts += [(1, 1, f"o{i}", "x #tea", "odd") for i in range(400)] * 2 + [(1, 1, "n", None, None)]
    short = spark.createDataFrame(posts, "batch_id long, source_task int, id string, text string, actor string")
    df = short.select(*(c.name if c.name in short.columns else F.lit(None).cast(c.dataType).alias(c.name) for c in POSTS_SCHEMA))
    actors = spark.createDataFrame([(1, "even"), (2, "odd"), (3, "silent")], "actor_id long, handle string")
    subjects = spark.createDataFrame([(1, "tea"), (2, "sea")], "subject_id int, tag string")
    interests = spark.createDataFrame([(a, s, 0.5) for a in (1, 2, 3) for s in (1, 2)], "actor_id long, subject_id int, weight double")
    found = {(r.actor_id, r.subject_id): r for r in interest_surprises(df, actors, interests, subjects).collect()}
    assert {k: (r.observed, r.surprise) for k, r in found.items()} == {
        (1, 1): (200, 0), (1, 2): (200, 0), (2, 1): (400, 1), (2, 2): (0, -1),
    }
    # 400 fair picks stay within 20 of 200 in 95 of 100 cases.
    assert all(170 <= r.low <= 190 and 210 <= r.high <= 230 for r in found.values())


def test_ranges_hold_the_expected_count(spark, small):
    rows = interest_surprises_query(spark, small).collect()
    assert rows and all(0 <= r.low <= r.high for r in rows)
    assert {r.surprise for r in rows} <= {-1, 0, 1}


def test_posts_of_a_very_active_actor_are_shared_by_tasks(spark, monkeypatch):
    monkeypatch.setattr(surprises, "POSTS_PER_TASK", 500)
    actor = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 100)
    posts = spark.range(10_000).select(F.lit(0).alias("source_task"), F.col("id").cast("string"), actor.alias("actor_id"))
    parts = surprises.by_actor(posts, 10_000).groupBy("actor_id", F.spark_partition_id().alias("part")).count().collect()
    sizes = {}
    for row in parts:
        sizes[row.part] = sizes.get(row.part, 0) + row["count"]
    assert sum(sizes.values()) == 10_000 and max(sizes.values()) < 1000
    # Other actors' posts stay together, but for those at the edge of a part.
    assert len([row for row in parts if row.actor_id != 7]) < 49 + 20
