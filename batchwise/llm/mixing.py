"""Mix sources to target weights by repeating documents a Poisson number of times.

A source's mean repetition rate is its target share of the corpus divided by
its present share. Each document's number of copies inverts the Poisson
distribution with that mean at a hash of its id, so a rerun repeats the same
documents. The copies are then shuffled globally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.llm.shared import read, staged

#: Targets follow present sizes to this power: below 1, small sources gain.
DEFAULT_POWER = 0.7


def poisson_steps(mean: float) -> tuple[int, np.ndarray]:
    """The least number of copies that can occur and cumulative probabilities from there.

    Numbers whose probabilities add up to less than 1e-16 at either end are
    left out, so the steps grow with the square root of the mean only.
    """
    if mean <= 0:
        return 0, np.ones(0)
    spread = 12 * math.sqrt(mean) + 30
    least = max(0, math.floor(mean - spread))
    k = np.arange(least + 1, math.ceil(mean + spread))
    start = least * math.log(mean) - math.lgamma(least + 1)
    logs = np.concatenate([[0.0], np.cumsum(math.log(mean) - np.log(k))]) + (start - mean)
    return least, np.minimum(np.cumsum(np.exp(logs)), 1.0)


def repetition_rates(docs: DataFrame, targets: Mapping[str | None, float] | None = None) -> DataFrame:
    """One row per source: its UTF-8 bytes, mean repetition rate, least number of copies and cumulative steps.

    ``targets`` maps sources to weights of any sum; sources that it leaves out
    get weight 0. Without it, weights are the sizes to ``DEFAULT_POWER``. The
    mean total size of the mix equals the size of ``docs``. A null source is a
    source of its own. Sources whose texts are all empty keep rate 1.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).cast("double").alias("bytes"))
    if targets is None:
        weighted = sizes.withColumn("weight", F.pow("bytes", F.lit(DEFAULT_POWER)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(s, float(w)) for s, w in targets.items()] or [(None, 0.0)], "target_source string, weight double"
        )
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("target_source")), "left").drop("target_source")
        weighted = weighted.fillna(0.0, ["weight"])
    weighted = staged(weighted, "source-weights")
    total, weights = weighted.where("bytes > 0").agg(F.sum("bytes"), F.sum("weight")).first()
    rate = F.when(F.col("bytes") > 0, F.col("weight") * (total or 0.0) / (weights or 1.0) / F.col("bytes"))
    rates = weighted.select("source", "bytes", F.coalesce(rate, F.lit(1.0)).alias("rate"))

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [poisson_steps(r) for r in rows.rate]
            yield rows.assign(least=[n for n, _ in found], steps=[s for _, s in found])

    return rates.mapInPandas(steps, "source string, bytes double, rate double, least int, steps array<double>")


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat every document as its source's rate asks and shuffle all copies.

    Returns the columns of ``docs`` and ``copy``, from 1 (a column of that name
    is replaced). Rows with equal ids are repeated equally often. Documents may
    get no copy: that is how a source shrinks.
    """
    # 53 bits of the hash make a number from 0 up to, but without, 1.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("source_"), draw.alias("draw"))
    # Few sources: the staged rates have a true size, by which Spark picks the join.
    joined = rows.join(rates.select("source", "least", "steps"), F.col("source_").eqNullSafe(F.col("source")))
    copies = F.expr("least + size(filter(steps, s -> s <= draw))")
    repeated = joined.withColumn("copies", copies).where("copies > 0").select(
        "row", F.explode(F.expr("sequence(1, copies)")).alias("copy")
    )
    place = F.xxhash64("row.doc_id", "copy", F.lit(seed + 1))
    shuffled = repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c != "copy"]
    return shuffled.select(*kept, "copy")


def mix_sources_query(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources raised and large ones lowered, in random order."""
    docs = read(spark, folder, "documents")
    return mix(docs, staged(repetition_rates(docs), "repetition-rates"))
