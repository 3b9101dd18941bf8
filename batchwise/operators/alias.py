"""Weighted picks in constant time with alias tables.

A group's ``n`` items get ``n`` slots of equal size. Each slot is shared by at
most two items, so a draw needs one look at one slot, however many items there
are. This pays where many draws are made from the same weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = "array<struct<share: double, item: bigint, other: bigint>>"


def alias_slots(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per slot, the share its own item keeps and the item that has the rest.

    Items are numbered as in ``weights``, which are at least 0 and not all 0.
    """
    left = weights * (len(weights) / weights.sum())
    share, other = np.ones(len(left)), np.arange(len(left))
    short, ample = np.flatnonzero(left < 1).tolist(), np.flatnonzero(left >= 1).tolist()
    while short and ample:
        needy, giver = short.pop(), ample[-1]
        share[needy], other[needy] = left[needy], giver
        left[giver] -= 1 - left[needy]
        if left[giver] < 1:
            short.append(ample.pop())
    return share, other


def alias_tables(weights: DataFrame, group: str, item: str, weight: str) -> DataFrame:
    """One row per ``group`` with ``slots``, built from its distinct (item, weight) rows.

    Groups and items are integers. Rows with a null or without a positive
    weight are left out, and so are groups that have no other rows. A group's
    items must fit in one row, as an actor's subjects do.
    """
    rows = weights.select(group, F.col(item).cast("bigint").alias("item"), F.col(weight).cast("double").alias("weight"))
    rows = rows.where(f"{group} is not null and item is not null and weight > 0").distinct()
    packed = rows.groupBy(F.col(group).cast("bigint").alias(group)).agg(
        F.array_sort(F.collect_list(F.struct("item", "weight"))).alias("items")
    )
    packed = packed.select(group, F.col("items.item").alias("item"), F.col("items.weight").alias("weight"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = []
            for items, given in zip(batch["item"], batch["weight"]):
                share, other = alias_slots(np.array(given, float))
                slots.append([{"share": s, "item": i, "other": items[o]} for s, i, o in zip(share, items, other)])
            yield pd.DataFrame({group: batch[group], "slots": slots})

    return packed.mapInPandas(build, f"{group} bigint, slots {SLOTS}")


def pick_from_slots(slots: Column, u: Column) -> Column:
    """The item that a draw ``u`` from 0 up to, but without, 1 falls on."""
    place = u * F.size(slots)
    # Rounding could carry a draw just below 1 past the last slot.
    at = F.least(F.floor(place).cast("int"), F.size(slots) - 1)
    slot = F.get(slots, at)
    return F.when(place - at < slot["share"], slot["item"]).otherwise(slot["other"])


def uniform_draw(*key: Column, seed: int) -> Column:
    """A draw from [0, 1) by a 64-bit hash of ``key``: quick, and the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(*key, F.lit(seed)), 11) / F.lit(float(1 << 53))
