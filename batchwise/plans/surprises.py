"""Actors who post about a subject more or less often than their interests say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.operators.alias import alias_tables, pick_from_slots, uniform_draw
from batchwise.operators.posts import POST_KEY
from batchwise.operators.sampling import DEFAULT_SEED
from batchwise.plans.generation import considered_posts
from batchwise.session import checkpointed, fresh_path
from batchwise.sources.tables import read_table


#: Posts whose redraws one task makes.
POSTS_PER_TASK = 50_000


def by_actor(posts: DataFrame, rows: int) -> DataFrame:
    """The same posts, of which there are about ``rows``, in even parts ordered by actor.

    Few parts hold posts of the same actor, so counts per actor shrink before they
    are shuffled. The posts of a very active actor are still shared by many tasks.
    """
    parts = -(-rows // POSTS_PER_TASK) or 1
    return posts.repartitionByRange(parts, "actor_id", "id", "source_task").sortWithinPartitions("actor_id")


def interest_surprises(
    posts: DataFrame,
    actors: DataFrame,
    interests: DataFrame,
    subjects: DataFrame,
    redraws: int = 100,
    tail: float = 0.025,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare tag counts with the range that chance gives them.

    Every post by a known actor with a known tag gets ``redraws`` other subjects,
    picked by its actor's interest weights. ``low`` and ``high`` are the counts
    that an actor's subject has in these redraws after the share ``tail`` at
    either end is left out. One row per distinct interest with a positive weight
    whose actor has such posts: ``actor_id``, ``subject_id``, ``observed``,
    ``low``, ``high`` and ``surprise``: 1 above the range, -1 below it, else 0.
    """
    if redraws < 1 or not 0 <= tail < 0.5:
        raise ValueError("redraws must be at least 1 and tail from 0 up to 0.5")
    # Hashtags are looked for once; what is kept of a post is small.
    considered, path = considered_posts(posts, actors, subjects), fresh_path(posts.sparkSession, "considered-posts")
    considered.write.parquet(path)
    seen = posts.sparkSession.read.schema(considered.schema).parquet(path)
    observed = checkpointed(seen.groupBy("actor_id", "subject_id").agg(F.count(F.lit(1)).alias("observed")))

    tables = alias_tables(interests, "actor_id", "subject_id", "weight")
    drawn = by_actor(seen.select(*POST_KEY, "actor_id").join(tables, "actor_id"), seen.count())
    drawn = drawn.withColumn("redraw", F.explode(F.sequence(F.lit(1), F.lit(int(redraws)))))
    u = uniform_draw(*(F.col(c) for c in POST_KEY), F.col("redraw"), seed=seed)
    # A column of its own is computed once; a pick looks at its draw several times.
    drawn = drawn.withColumn("u", u)
    drawn = drawn.select("actor_id", "redraw", pick_from_slots(F.col("slots"), F.col("u")).alias("subject_id"))
    counts = drawn.groupBy("actor_id", "subject_id", "redraw").agg(F.count(F.lit(1)).alias("n"))
    # A subject has no row for the redraws in which nobody picked it.
    found = counts.groupBy("actor_id", "subject_id").agg(F.sort_array(F.collect_list("n")).alias("counts"))

    cut = int(tail * redraws)
    missing = F.lit(redraws) - F.coalesce(F.size("counts"), F.lit(0))
    at = lambda place: F.coalesce(F.get("counts", F.lit(place) - missing), F.lit(0)).cast("bigint")
    rows = interests.where("weight > 0").select("actor_id", "subject_id").distinct()
    rows = rows.join(observed.select("actor_id").distinct(), "actor_id", "left_semi")
    rows = rows.join(observed, ["actor_id", "subject_id"], "left").join(found, ["actor_id", "subject_id"], "left")
    ranges = rows.select(
        "actor_id", "subject_id", F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
        at(cut).alias("low"), at(redraws - 1 - cut).alias("high"),
    )
    surprise = F.when(F.col("observed") > F.col("high"), 1).when(F.col("observed") < F.col("low"), -1).otherwise(0)
    return ranges.withColumn("surprise", surprise)


def interest_surprises_query(spark: SparkSession, folder: str) -> DataFrame:
    names = ("posts", "actors", "interests", "subjects")
    return interest_surprises(*(read_table(spark, folder, name) for name in names))
