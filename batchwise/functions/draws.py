"""Seeded uniform draws that any engine and any partitioning reproduce.

``u(seed, salt, key)`` hashes the text ``'seed:salt:key'`` with MD5, reads
its first 8 hex digits as an unsigned 32-bit integer and centres it in its
cell: ``(value + 0.5) / 2**32``. It lies strictly between 0 and 1 and depends
on nothing but its inputs, unlike ``rand()``, which follows partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def seeded_uniform(seed: int, salt: str, key: Column) -> Column:
    """Uniform draw in (0, 1) for ``key`` (a string column) under ``seed`` and ``salt``."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (bits.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)


def post_key(source_task="source_task", post_id="id") -> Column:
    """The text 'source_task:id' that keys a post's draws."""
    return F.concat_ws(":", F.col(source_task).cast("string"), F.col(post_id))
