"""Near-duplicate vectors: learned binary codes, Hamming tables, exact cosines.

Iterative quantisation learns rotations that turn vectors into balanced binary
codes in which close vectors differ in few bits. Each code is cut into short
keys, and every key position is a table. Vectors that agree on a key are
compared with their original values in double precision.

A crowded key is cut into parts that are compared part by part in separate
tasks. Of a pair that meets in several tables only the first meeting counts,
which each task can tell from the two codes, so no pairs are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from batchwise.llm.components import connected_components
from batchwise.llm.shared import read, staged

#: Vectors from which the rotations are learned, at most.
SAMPLE_VECTORS = 10_000
#: Tables, each with a key of its own. More tables find more of the close pairs.
TABLES = 12
KEY_BITS = 16
#: Vectors of one key that are compared in one go.
PART = 1024


@dataclass(frozen=True)
class Codes:
    """A centre and, side by side, the directions whose signs are the bits."""

    centre: np.ndarray
    directions: np.ndarray

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """One 16-bit key per table for each unit vector."""
        bits = (unit - self.centre) @ self.directions > 0
        return bits.reshape(len(unit), -1, KEY_BITS) @ (1 << np.arange(KEY_BITS))


def learn_codes(sample: np.ndarray, seed: int = 0, rounds: int = 40) -> Codes:
    """Learn rotations by iterative quantisation from unit vectors (one per row).

    Each rotation starts at random and alternates between taking the signs and
    finding the rotation that brings the data closest to them. Short vectors
    need more rotations to fill all keys.
    """
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    centre = sample.mean(0) if len(sample) else np.zeros(width)
    found: list[np.ndarray] = []
    while sum(d.shape[1] for d in found) < TABLES * KEY_BITS:
        turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(rounds if len(sample) else 0):
            u, _, v = np.linalg.svd(np.sign((sample - centre) @ turn).T @ (sample - centre))
            turn = (u @ v).T
        found.append(turn)
    return Codes(centre, np.concatenate(found, 1)[:, : TABLES * KEY_BITS])


def usable(vectors: DataFrame, embedding: str = "embedding") -> DataFrame:
    """The rows whose vector has only finite components and isn't all zero."""
    bad = "x -> x is null or isnan(x) or abs(x) = double('infinity')"
    return vectors.where(f"{embedding} is not null and not exists({embedding}, {bad}) and exists({embedding}, x -> x <> 0)")


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps squares within range.
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _close_rows(
    x: np.ndarray, groups: np.ndarray, part: np.ndarray, one: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group with a cosine of at least ``least``.

    ``groups`` holds the first row of each group and the number of rows. Where
    ``one`` is false, a group holds two parts and only pairs across them count.
    """
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    sizes = np.diff(groups)
    small = np.repeat(sizes <= 32, sizes)
    end = np.repeat(groups[1:], sizes)
    for k in range(1, int(sizes[sizes <= 32].max(initial=1))):
        i = np.flatnonzero(small & (np.arange(len(x)) + k < end))
        near = np.einsum("ij,ij->i", x[i], x[i + k]) >= least
        left.append(i[near])
        right.append(i[near] + k)
    for a, b in zip(groups[:-1][sizes > 32], groups[1:][sizes > 32]):
        i, j = np.nonzero(np.triu(x[a:b] @ x[a:b].T >= least, 1))
        left.append(i + a)
        right.append(j + a)
    i, j = np.concatenate(left), np.concatenate(right)
    counts = one[i] | (part[i] != part[j])
    return i[counts], j[counts]


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows reaches by the pairs (i, j)."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if np.array_equal(root, before):
            return root


def _whole_groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in portions that end where a group ends, with the groups' bounds."""
    kept: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([kept, rows]).combine_chunks() if kept is not None else rows
        keys = np.stack([rows.column(c).to_numpy() for c in names])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
        kept = rows.slice(starts[-1])
    if kept is not None and kept.num_rows:
        yield kept, np.array([0, kept.num_rows])


def near_vector_links(vectors: DataFrame, codes: Codes, least: float) -> DataFrame:
    """Links found among ``vectors`` (vec_id, embedding), summed up per task.

    Rows are ``vec_id``, ``links`` (others linked with it) and ``to``, a vector
    of the same connected group.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                rows = batch.slice(a, 1000)
                keys = codes.keys(_unit(matrix(rows.column(1)))).astype(np.int32)
                starts = pa.array(np.arange(len(keys) + 1) * TABLES, pa.int32())
                lists = pa.ListArray.from_arrays(starts, pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=["vec_id", "embedding", "keys"])

    schema = vectors.select("vec_id", "embedding").schema.add("keys", ArrayType(IntegerType()))
    coded = staged(vectors.select("vec_id", "embedding").mapInArrow(keyed, schema), "codes")
    tables = coded.select("vec_id", F.posexplode("keys").alias("tab", "key"))
    shared = tables.groupBy("tab", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = shared.select("tab", "key", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    placed = coded.select("*", F.posexplode("keys").alias("tab", "key")).join(shared, ["tab", "key"])
    met = placed.withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    group = ["tab", "key", "low", "high"]
    met = met.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    met = met.select(*group, "part", "vec_id", "embedding", "keys").repartition(*group).sortWithinPartitions(*group)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, groups in _whole_groups(batches, group):
            column = lambda name: rows.column(name).combine_chunks()
            number = lambda name: rows.column(name).to_numpy()
            x, keys = _unit(matrix(column("embedding"))), matrix(column("keys")).astype(int)
            i, j = _close_rows(x, groups, number("part"), number("low") == number("high"), least)
            first = (keys[i] == keys[j]).argmax(1) == number("tab")[i]
            i, j = i[first], j[first]
            links = np.bincount(i, minlength=len(x)) + np.bincount(j, minlength=len(x))
            linked, ids = np.flatnonzero(links), number("vec_id")
            root = _roots(len(x), i, j)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[root[linked]])], names=["vec_id", "links", "to"]
            )

    return met.mapInArrow(compare, "vec_id bigint, links bigint, to bigint")


def near_vector_groups(vectors: DataFrame, least: float = 0.95, seed: int = 0) -> DataFrame:
    """Link vectors with a cosine of at least ``least`` and group the linked ones.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``. Returns ``vec_id``,
    ``n_links``, ``component_id`` (smallest id of the group) and ``kept`` (true
    for that one). Vectors that are null, zero or hold null or non-finite
    components are linked with nothing. Links are exact, but a few pairs near
    the threshold may be missed, since their codes can differ in every key.
    """
    good = usable(vectors.select("vec_id", "embedding"))
    sample = good.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toPandas()
    if sample.empty:
        links = vectors.sparkSession.createDataFrame([], "vec_id bigint, links bigint, to bigint")
    else:
        codes = learn_codes(_unit(np.stack(sample.embedding.to_list()).astype(float)), seed)
        links = staged(near_vector_links(good, codes, least), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    groups = groups.withColumnRenamed("id", "vec_id")
    found = vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def near_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and which one to keep."""
    return near_vector_groups(read(spark, folder, "embeddings"))
