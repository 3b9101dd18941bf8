"""Batch-scoped counting: grouped counts, count maps and top-n.

Every aggregate here takes its scope (normally ``batch_id``) as grouping
columns, so counts restart in each batch and never carry over. Spark plans
each as a partial aggregate before the shuffle: a hot key (one location with
half the rows) costs one partial row per task, not a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def batch_group_count(
    df: DataFrame,
    keys: Sequence[str],
    scope: Sequence[str] = ("batch_id",),
    count_col: str = "count",
) -> DataFrame:
    """Rows per ``scope`` and ``keys``; a null key is a group of its own."""
    return df.groupBy(*scope, *keys).agg(F.count(F.lit(1)).alias(count_col))


def entries_to_map(key: str, value: str) -> Column:
    """Aggregate (key, value) rows of a group into a map sorted by key.

    Null keys must be filtered out before; a map cannot hold one.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(key), F.col(value))))
    return F.map_from_entries(entries)


def empty_count_map() -> Column:
    return F.create_map().cast("map<string,bigint>")


def count_map(
    df: DataFrame,
    key: str,
    scope: Sequence[str] = ("batch_id",),
    map_col: str = "counts",
    all_scopes: DataFrame | None = None,
) -> DataFrame:
    """One row per scope holding ``{key value: rows}``; null keys are skipped.

    Rows are counted first (partial aggregation), so only one row per distinct
    key and scope reaches the map-building step. A map is one value: use it
    for keys of bounded cardinality per scope, such as locations or hashtags.

    ``all_scopes`` lists every scope that must appear; scopes without rows
    get an empty map.
    """
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(*scope, key)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    maps = counts.groupBy(*scope).agg(entries_to_map(key, "_n").alias(map_col))
    if all_scopes is None:
        return maps
    grid = all_scopes.select(*scope).distinct()
    return grid.join(maps, list(scope), "left").select(
        *scope, F.coalesce(F.col(map_col), empty_count_map()).alias(map_col)
    )


def top_n_of_map(map_column: Column, n: int) -> Column:
    """Keep the ``min(n, size)`` entries with the largest values.

    Ties go to the smaller key in code point order. ``n = 0`` gives an empty
    map; a negative ``n`` is an error.
    """
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    entries = F.array_sort(
        F.map_entries(map_column),
        lambda a, b: F.when(a["value"] > b["value"], F.lit(-1))
        .when(a["value"] < b["value"], F.lit(1))
        .when(a["key"] < b["key"], F.lit(-1))
        .when(a["key"] > b["key"], F.lit(1))
        .otherwise(F.lit(0)),
    )
    kept = F.slice(entries, 1, n) if n > 0 else F.filter(entries, lambda e: F.lit(False))
    return F.map_from_entries(kept)


def top_n_rows(
    counts: DataFrame,
    scope: Sequence[str],
    key: str,
    value: str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` rows per scope with the largest ``value``, ranked from 1.

    Ties go to the smaller key. Spark turns the rank filter into a
    ``WindowGroupLimit`` that trims each task's rows before the shuffle.
    """
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    order = Window.partitionBy(*scope).orderBy(F.col(value).desc(), F.col(key).asc())
    return (
        counts.withColumn(rank_col, F.row_number().over(order))
        .filter(F.col(rank_col) <= n)
    )
