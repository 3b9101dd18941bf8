"""Per-batch counts of posts: by location, by actor, as maps and as top-n.

Each transform takes the raw post rows, keeps each post once and groups with
``batch_id`` among the keys, so counts restart in every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwise.functions.text import code_points, folded
from batchwise.operators.counts import (
    batch_group_count,
    count_map,
    top_n_of_map,
    top_n_rows,
)
from batchwise.operators.posts import distinct_posts
from batchwise.plans.sql import DISTINCT_POSTS_CTE
from batchwise.session import checkpointed
from batchwise.sources.tables import read_table


def location_counts(posts: DataFrame) -> DataFrame:
    """``(batch_id, location, count)``; a null location is its own group."""
    return batch_group_count(distinct_posts(posts, ["batch_id", "location"]), ["location"])


def location_map(posts: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """``(batch_id, location_counts)``; null locations are left out.

    ``batches`` (any frame with ``batch_id``) lists the batches that must get
    a row; those without posts get an empty map.
    """
    return count_map(
        distinct_posts(posts, ["batch_id", "location"]),
        "location",
        map_col="location_counts",
        all_scopes=batches,
    )


def location_summary(posts: DataFrame) -> DataFrame:
    """Several aggregates per batch and location in one pass."""
    p = distinct_posts(posts, ["batch_id", "location", "actor", "emitted_at", code_points("text").alias("chars")])
    return p.groupBy("batch_id", "location").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("actor").alias("actors"),
        F.min("emitted_at").alias("first_emitted"),
        F.max("emitted_at").alias("last_emitted"),
        F.avg("chars").cast("double").alias("mean_text_chars"),
    )


def post_counts(posts: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Delivered rows and distinct posts per batch, zero for empty batches.

    Rows are first counted per post key, so the distinct count needs no
    second pass over the raw rows.
    """
    per_post = posts.groupBy("batch_id", "source_task", "id").agg(F.count(F.lit(1)).alias("_copies"))
    counts = per_post.groupBy("batch_id").agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("posts")
    )
    if batches is None:
        return counts
    grid = batches.select("batch_id").distinct()
    return grid.join(counts, "batch_id", "left").select(
        "batch_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
    )


def clean_location_key(location) -> F.Column:
    """Location trimmed of U+0000..U+0020 at both ends, then lower-cased."""
    return folded(location)


def clean_location_counts(posts: DataFrame) -> DataFrame:
    p = distinct_posts(posts, ["batch_id", "location"])
    return batch_group_count(p.withColumn("location_key", clean_location_key("location")), ["location_key"])


def actor_counts(posts: DataFrame) -> DataFrame:
    """Posts per actor and batch; the hot actor is summed map-side first."""
    return batch_group_count(distinct_posts(posts, ["batch_id", "actor"]), ["actor"])


def actor_activity_span(posts: DataFrame) -> DataFrame:
    p = distinct_posts(posts, ["batch_id", "actor", "emitted_at"]).filter(F.col("actor").isNotNull())
    return p.groupBy("actor").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("emitted_at").alias("first_emitted"),
        F.max("emitted_at").alias("last_emitted"),
    )


def location_totals(posts: DataFrame) -> DataFrame:
    """Posts per location over all batches and each location's share."""
    counts = checkpointed(
        distinct_posts(posts, ["location"]).groupBy("location").agg(F.count(F.lit(1)).alias("posts"))
    )
    # Every post has one location (null included), so the total is the sum of
    # the small per-location table, read from its checkpoint.
    total = counts.agg(F.sum("posts")).first()[0] or 0
    return counts.withColumn("share", F.try_divide(F.col("posts"), F.lit(total)).cast("double"))


def cumulative_location_counts(posts: DataFrame) -> DataFrame:
    """Running post counts per location along ``batch_id``.

    The window runs over per-batch counts, at most one row per batch and
    location, so a dominant location is a short series, not a hot partition.
    """
    return running_from_counts(location_counts(posts))


def running_from_counts(counts: DataFrame) -> DataFrame:
    """Running sums of per-batch ``count`` per location, along ``batch_id``."""
    upto = Window.partitionBy("location").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.select(
        "batch_id", "location", F.sum("count").over(upto).cast("bigint").alias("running_count")
    )


def top_locations_per_batch(posts: DataFrame, n: int = 2) -> DataFrame:
    return top_locations(location_counts(posts), n)


def top_locations(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` largest rows of each batch in a table of location counts."""
    ranked = top_n_rows(counts.filter(F.col("location").isNotNull()), ["batch_id"], "location", "count", n)
    return ranked.select("batch_id", F.col("rank").cast("int"), "location", "count")


def top_actors(posts: DataFrame, n: int = 3) -> DataFrame:
    counts = actor_counts(posts).filter(F.col("actor").isNotNull())
    ranked = top_n_rows(counts, ["batch_id"], "actor", "count", n)
    return ranked.select("batch_id", F.col("rank").cast("int"), "actor", F.col("count").alias("posts"))


def top_locations_map(posts: DataFrame, batches: DataFrame, n: int = 2) -> DataFrame:
    maps = location_map(posts, batches)
    return maps.select("batch_id", top_n_of_map(F.col("location_counts"), n).alias("top_locations"))


def shard_location_maps(posts: DataFrame, batches: DataFrame, spark: SparkSession, n: int = 6) -> DataFrame:
    """One location count map per batch and explicit shard ``source_task mod n``.

    Shards are a column, not a physical placement, so the result is the same
    on every run and at every width.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    p = distinct_posts(posts, ["batch_id", "location"]).withColumn(
        "shard", F.pmod(F.col("source_task"), F.lit(n)).cast("int")
    )
    grid = batches.select("batch_id").distinct().select(
        "batch_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("shard")
    )
    return count_map(p, "location", ["batch_id", "shard"], "shard_counts", all_scopes=grid)


# ---------------------------------------------------------------- queries


def batch_location_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return location_summary(read_table(spark, folder, "posts"))


def clean_location_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return clean_location_counts(read_table(spark, folder, "posts"))


def actor_counts_per_batch_query(spark: SparkSession, folder: str) -> DataFrame:
    return actor_counts(read_table(spark, folder, "posts"))


def actor_activity_span_query(spark: SparkSession, folder: str) -> DataFrame:
    return actor_activity_span(read_table(spark, folder, "posts"))


def location_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    return location_totals(read_table(spark, folder, "posts"))


def top_n_per_batch_query(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return top_locations_per_batch(read_table(spark, folder, "posts"), n)


def top_actors_per_batch_query(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return top_actors(read_table(spark, folder, "posts"), n)


def top_n_of_map_query(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return top_locations_map(
        read_table(spark, folder, "posts"), read_table(spark, folder, "batch_log"), n
    )


def shard_location_maps_query(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    return shard_location_maps(
        read_table(spark, folder, "posts"), read_table(spark, folder, "batch_log"), spark, n
    )


# ------------------------------------------------------------ statements

LOCATION_COUNTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT batch_id, location, count(*) AS count FROM p GROUP BY batch_id, location
"""

LOCATION_MAP_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
c AS (SELECT batch_id, location, count(*) AS n FROM p WHERE location IS NOT NULL GROUP BY 1, 2),
m AS (SELECT batch_id, map(list(location ORDER BY location), list(n ORDER BY location)) AS location_counts
      FROM c GROUP BY 1),
b AS (SELECT DISTINCT batch_id FROM batch_log)
SELECT b.batch_id, coalesce(m.location_counts, MAP {{}}::MAP(VARCHAR, BIGINT)) AS location_counts
FROM b LEFT JOIN m USING (batch_id)
"""

LOCATION_SUMMARY_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT batch_id, location, count(*) AS posts, count(DISTINCT actor) AS actors,
       min(emitted_at) AS first_emitted, max(emitted_at) AS last_emitted,
       avg(length(text))::DOUBLE AS mean_text_chars
FROM p GROUP BY batch_id, location
"""

POST_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT batch_id FROM batch_log),
c AS (SELECT batch_id, count(*) AS rows, count(DISTINCT (source_task, id)) AS posts FROM posts GROUP BY 1)
SELECT b.batch_id, coalesce(c.rows, 0) AS rows, coalesce(c.posts, 0) AS posts
FROM b LEFT JOIN c USING (batch_id)
"""

CLEAN_LOCATION_COUNTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT batch_id,
       lower(regexp_replace(location, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS location_key,
       count(*) AS count
FROM p GROUP BY 1, 2
"""

ACTOR_COUNTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT batch_id, actor, count(*) AS count FROM p GROUP BY batch_id, actor
"""

ACTOR_ACTIVITY_SPAN_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT actor, count(*) AS posts, count(DISTINCT batch_id) AS batches,
       min(emitted_at) AS first_emitted, max(emitted_at) AS last_emitted
FROM p WHERE actor IS NOT NULL GROUP BY actor
"""

LOCATION_TOTALS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
c AS (SELECT location, count(*) AS posts FROM p GROUP BY location)
SELECT location, posts, posts / sum(posts) OVER () AS share FROM c
"""

CUMULATIVE_LOCATION_COUNTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
c AS (SELECT batch_id, location, count(*) AS n FROM p GROUP BY 1, 2)
SELECT batch_id, location,
       sum(n) OVER (PARTITION BY location ORDER BY batch_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_count
FROM c
"""

TOP_LOCATIONS_PER_BATCH_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
c AS (SELECT batch_id, location, count(*) AS count FROM p WHERE location IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY count DESC, location) AS rank FROM c)
SELECT batch_id, rank::INTEGER AS rank, location, count FROM r WHERE rank <= 2
"""

TOP_ACTORS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
c AS (SELECT batch_id, actor, count(*) AS posts FROM p WHERE actor IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY posts DESC, actor) AS rank FROM c)
SELECT batch_id, rank::INTEGER AS rank, actor, posts FROM r WHERE rank <= 3
"""

TOP_LOCATIONS_MAP_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
c AS (SELECT batch_id, location, count(*) AS n FROM p WHERE location IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, location) AS rk FROM c),
m AS (SELECT batch_id, map(list(location ORDER BY location), list(n ORDER BY location)) AS top_locations
      FROM r WHERE rk <= 2 GROUP BY 1),
b AS (SELECT DISTINCT batch_id FROM batch_log)
SELECT b.batch_id, coalesce(m.top_locations, MAP {{}}::MAP(VARCHAR, BIGINT)) AS top_locations
FROM b LEFT JOIN m USING (batch_id)
"""

SHARD_LOCATION_MAPS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
c AS (SELECT batch_id, (source_task % 6)::INTEGER AS shard, location, count(*) AS n
      FROM p WHERE location IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT batch_id, shard, map(list(location ORDER BY location), list(n ORDER BY location)) AS shard_counts
      FROM c GROUP BY 1, 2),
g AS (SELECT DISTINCT batch_id, s::INTEGER AS shard FROM batch_log, range(6) t(s))
SELECT g.batch_id, g.shard, coalesce(m.shard_counts, MAP {{}}::MAP(VARCHAR, BIGINT)) AS shard_counts
FROM g LEFT JOIN m USING (batch_id, shard)
"""
