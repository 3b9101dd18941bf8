"""Reproducible draws: random weights, weighted and uniform picks, sampling.

All draws come from :func:`batchwise.functions.draws.seeded_uniform`, a hash of
``(seed, salt, key)``, so results are the same at any width and on any rerun.
Separate salts keep the draws of one row independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwise.functions.draws import seeded_uniform
from batchwise.operators.sequence import running_total, value_blocks

DEFAULT_SEED = 42


def bernoulli_sample(df: DataFrame, key: Column, fraction: float, seed: int = DEFAULT_SEED, salt: str = "sample") -> DataFrame:
    """Keep rows whose seeded draw is below ``fraction``.

    A larger fraction keeps a superset, since each row's draw is fixed.
    """
    return df.filter(seeded_uniform(seed, salt, key) < F.lit(float(fraction)))


def flat_dirichlet(pairs: DataFrame, group: str, key: Column, seed: int = DEFAULT_SEED, salt: str = "interest", col: str = "weight") -> DataFrame:
    """Append normalised ``-ln(u)`` weights per ``group``: a flat Dirichlet draw.

    A group is one actor's subjects, bounded by the subject vocabulary.
    """
    e = -F.log(seeded_uniform(seed, salt, key))
    per_group = Window.partitionBy(group)
    return pairs.withColumn("_e", e).withColumn(col, F.col("_e") / F.sum("_e").over(per_group)).drop("_e")


def cumulative_vectors(weights: DataFrame, group: str, item: str, weight: str) -> DataFrame:
    """Per ``group``, the array of ``(item, cum)`` sorted by ``item``.

    ``cum`` is the running sum of the distinct rows' weights divided by
    their total. Each vector is one group's entries (an actor's interests,
    at most one per subject), so its size is bounded by the item vocabulary.
    """
    rows = weights.select(group, item, weight).distinct()
    upto = Window.partitionBy(group).orderBy(item).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    cum = rows.withColumn("_cum", F.sum(weight).over(upto) / F.sum(weight).over(whole))
    return cum.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct(F.col(item).alias("item"), F.col("_cum").alias("cum")))).alias("_cdf")
    )


def pick_from_vector(cdf: Column, u: Column) -> Column:
    """The first item whose cumulative weight is at least ``u``, else the last.

    A draw of exactly 0 picks the first entry; a null vector gives null.
    """
    below = F.size(F.filter(cdf, lambda e: e["cum"] < u))
    index = F.least(below, F.size(cdf) - 1)
    return F.element_at(cdf, (index + 1).cast("int"))["item"]


def weighted_pick_per_group(facts: DataFrame, fact_group: Column, vectors: DataFrame, group: str, u: Column, col: str) -> DataFrame:
    """Pick an item per fact row from its group's weights, drawn with ``u``."""
    dim = vectors.withColumnRenamed(group, "_group")
    joined = facts.join(dim, fact_group == F.col("_group"), "left")
    return joined.withColumn(col, pick_from_vector(F.col("_cdf"), u)).drop("_cdf", "_group")


def weight_intervals(items: DataFrame, order: str, weight: str, buckets: int | None = None) -> tuple[DataFrame, int]:
    """Intervals ``(lo, hi]`` of [0, 1] per item, exploded over the buckets they touch.

    Returns the interval table (about ``items + buckets`` rows) and the
    bucket count. An item covers the draws for which it is the first whose
    normalised cumulative ``weight``, in ``order``, is at least the draw; the
    last item also takes anything above its end.
    """
    stats = items.agg(
        F.count(F.lit(1)).alias("n"), F.sum(weight).alias("total"), F.max(order).alias("hi")
    ).first()
    n_items, total, last_key = stats["n"], stats["total"], stats["hi"]
    if buckets is None:
        buckets = max(1024, 4 * n_items)
    if not n_items or not total:
        raise ValueError("weighted pick needs at least one item with positive weight")
    ranked = running_total(
        items,
        [value_blocks(items, order, rows=n_items)],
        [F.col(order)],
        F.col(weight),
        col="_hi_raw",
        before_col="_lo_raw",
    )
    intervals = (
        ranked.withColumn("_hi", F.col("_hi_raw") / F.lit(float(total)))
        .withColumn("_lo", F.col("_lo_raw") / F.lit(float(total)))
        .withColumn("_hi", F.when(F.col(order) == F.lit(last_key), F.lit(float("inf"))).otherwise(F.col("_hi")))
        .withColumn(
            "_bucket",
            F.explode(
                F.sequence(
                    F.least(F.floor(F.col("_lo") * buckets), F.lit(buckets - 1)).cast("bigint"),
                    F.least(F.floor(F.least(F.col("_hi"), F.lit(1.0)) * buckets), F.lit(buckets - 1)).cast("bigint"),
                )
            ),
        )
        .drop("_hi_raw", "_lo_raw", weight)
    )
    return intervals, buckets


def pick_in_intervals(facts: DataFrame, u: Column, intervals: DataFrame, buckets: int) -> DataFrame:
    """Join each fact to the one interval holding its draw ``u``."""
    keyed = facts.withColumn("_u", u).withColumn(
        "_bucket", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("bigint")
    )
    joined = keyed.join(intervals, "_bucket").filter(
        (F.col("_lo") < F.col("_u")) & (F.col("_u") <= F.col("_hi"))
    )
    return joined.drop("_bucket", "_lo", "_hi", "_u")
