"""Dimension lookups.

Joins carry no hints: Spark broadcasts a dimension by its size in bytes, and
otherwise shuffles both sides, where adaptive execution splits a hot key (one
actor with a tenth of all posts) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def home_locations(actors: DataFrame) -> DataFrame:
    """The actor dimension as ``(handle, home_location)``; handles are unique."""
    return actors.select("handle", F.col("location").alias("home_location"))


def with_home_location(posts: DataFrame, actors: DataFrame) -> DataFrame:
    """Append ``home_location`` for the handle equal to ``actor`` exactly.

    A null actor, an unknown handle and a null home location all give null.
    Handles are unique, so no post is repeated or dropped.
    """
    dim = home_locations(actors)
    return posts.join(dim, posts["actor"] == dim["handle"], "left").drop(dim["handle"])


def with_each(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pair every row of ``df`` with every row of a vocabulary such as the subjects."""
    return df.crossJoin(vocabulary)
