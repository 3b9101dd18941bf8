"""Running totals and dense positions in a global order, without a single-task window.

A window ordered over a whole table runs in one task. Instead, rows are
grouped into blocks that follow the order, the blocks are summed, each block
gets the total of the blocks before it as an offset, and rows are summed or
numbered inside their block. Only the small table of block totals is ordered
globally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwise.session import checkpointed

def _offsets(sums: DataFrame, outer: Sequence[str], block_names: Sequence[str]) -> DataFrame:
    """For each block, ``_off``: the sums ``_s`` of all blocks before it."""
    before = Window.partitionBy(*outer).orderBy(*block_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_off", F.coalesce(F.sum("_s").over(before), F.lit(0)))
    if outer:
        totals = sums.groupBy(*outer).agg(F.sum("_s").alias("_tot"))
        outer_before = Window.orderBy(*outer).rowsBetween(Window.unboundedPreceding, -1)
        outer_off = F.coalesce(F.sum("_tot").over(outer_before), F.lit(0))
        totals = totals.withColumn("_outer_off", outer_off).select(*outer, "_outer_off")
        offsets = offsets.join(totals, list(outer)).withColumn("_off", F.col("_off") + F.col("_outer_off"))
    return offsets.select(*outer, *block_names, "_off")


def running_total(
    df: DataFrame,
    blocks: Sequence[Column],
    order: Sequence[Column],
    value: Column,
    outer: Sequence[str] = (),
    col: str = "running",
    before_col: str | None = None,
) -> DataFrame:
    """Append ``col``: the sum of ``value`` over rows up to and including this one.

    ``blocks`` are expressions that, after the ``outer`` columns, split the
    order into consecutive blocks: every row of an earlier block sorts before
    every row of a later one. ``order`` is the order inside a block and must
    be total. ``outer`` is a coarse prefix of the order with few distinct
    values (such as ``batch_id``); its totals are ordered in one small step.

    ``before_col``, if given, receives the sum over the rows before this one.
    Both are built from the same additions, so without ``outer`` a row's
    ``before_col`` equals the previous row's ``col`` exactly, even for
    floating-point values: intervals built from them never gap or overlap.
    """
    block_names = [f"_blk{i}" for i in range(len(blocks))]
    keys = [*outer, *block_names]
    tagged = df.withColumns({name: expr for name, expr in zip(block_names, blocks)})
    within = Window.partitionBy(*keys).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = tagged.withColumn("_v", value).withColumn("_r", F.sum("_v").over(upto))
    tagged = tagged.withColumn("_rb", F.coalesce(F.lag("_r").over(within), F.lit(0)))

    # A block's sum is its last running value, the same additions as above.
    sums = tagged.groupBy(*keys).agg(F.max_by("_r", F.struct(*order)).alias("_s"))
    offsets = _offsets(sums, outer, block_names)

    # The offsets are one row per block. Adaptive execution measures them when
    # the aggregate finishes and broadcasts them if they are under its
    # threshold, else keeps the shuffle join; no extra pass over the input.
    summed = tagged.join(offsets, keys).withColumn(
        col, F.col("_off") + F.col("_r")
    )
    if before_col:
        summed = summed.withColumn(before_col, F.col("_off") + F.col("_rb"))
    return summed.drop(*block_names, "_off", "_v", "_r", "_rb")


def positions(
    df: DataFrame,
    blocks: Sequence[Column],
    order: Sequence[Column],
    outer: Sequence[str] = (),
    col: str = "position",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Append ``col``: the dense 0-based position of each row in the order.

    ``keys`` may hold the same rows with only the columns that ``blocks`` and
    ``outer`` need. Blocks are then counted from it first, so the wide rows are
    read and sorted once.
    """
    if keys is None:
        numbered = running_total(df, blocks, order, F.lit(1).cast("bigint"), outer, "_upto", before_col=col)
        return numbered.drop("_upto").withColumn(col, F.col(col).cast("bigint"))
    named = {f"_blk{i}": expr for i, expr in enumerate(blocks)}
    counts = keys.withColumns(named).groupBy(*outer, *named).agg(F.count(F.lit(1)).alias("_s"))
    offsets = _offsets(checkpointed(counts), outer, list(named))
    within = Window.partitionBy(*outer, *named).orderBy(*order)
    numbered = df.withColumns(named).withColumn("_n", F.row_number().over(within)).join(offsets, [*outer, *named])
    return numbered.withColumn(col, (F.col("_off") + F.col("_n") - 1).cast("bigint")).drop(*named, "_n", "_off")


def value_blocks(df: DataFrame, key: str, rows_per_block: int = 1_000_000, rows: int | None = None) -> Column:
    """A block expression for a numeric ``key``: ranges that hold about ``rows_per_block`` rows each.

    The borders are quantiles, taken from a mergeable sketch of all keys, so keys
    that crowd into one range are still spread over many blocks. ``rows`` is the
    row count if the caller has it.
    """
    blocks = -(-(df.count() if rows is None else int(rows)) // rows_per_block)
    if blocks <= 1:
        return F.lit(0)
    shares = [i / blocks for i in range(1, blocks)]
    borders = sorted(set(df.agg(F.percentile_approx(key, shares, 20 * blocks)).first()[0] or []))
    # Two short searches instead of one through all borders.
    size = max(1, math.isqrt(len(borders)))
    groups = [borders[i : i + size] for i in range(0, len(borders), size)]
    below = lambda values: F.size(F.filter(values, lambda border: border < F.col(key)))
    group = F.greatest(below(F.lit([g[0] for g in groups])), F.lit(1))
    return (group - 1) * F.lit(size) + below(F.element_at(F.lit(groups), group))
