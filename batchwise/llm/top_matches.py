"""Exact search for the k best inner products with two cover trees.

Queries and data are cut into blocks, and every block of queries meets every
block of data in some task. There both blocks become trees whose nodes cover
their points by a ball. A pair of nodes is skipped when even its best possible
product is below the kth best that each query of the node has already.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwise.llm.shared import read

QUERY_BLOCK, DATA_BLOCK = 512, 4096
LEAF = 64
CHILDREN = 16


@dataclass
class Node:
    """A ball around ``centre`` that holds the points ``rows`` of its block."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A tree over the rows of ``x`` whose balls shrink from level to level.

    A node's children are centred on points at least half its radius apart, and
    each point joins the nearest of them. Radii are measured, not assumed, so
    the bounds hold even where ``CHILDREN`` centres can't cover all points closely.
    """
    rows = np.arange(len(x)) if rows is None else rows
    points = x[rows]
    centre = points[0]
    away = np.sqrt(((points - centre) ** 2).sum(1))
    node = Node(rows, centre, float(away.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, owner = away.copy(), np.zeros(len(rows), int)
    for k in range(1, CHILDREN):
        far = int(nearest.argmax())
        if nearest[far] < node.radius / 2:
            break
        d = np.sqrt(((points - points[far]) ** 2).sum(1))
        closer = d < nearest
        nearest[closer], owner[closer] = d[closer], k
    for k in np.unique(owner):
        node.children.append(cover_tree(x, rows[owner == k]))
    return node


class BestMatches:
    """The ``k`` best scores of each query so far; of equal ones the smaller id wins."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.tree = cover_tree(queries)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def _compare(self, q: np.ndarray, data: np.ndarray, ids: np.ndarray) -> None:
        new = self.queries[q] @ data.T
        new[self.query_ids[q][:, None] == ids] = -np.inf
        better = (new >= self.scores[q, -1:]).any(0)
        scores = np.concatenate([self.scores[q], new[:, better]], 1)
        both = np.concatenate([self.ids[q], np.broadcast_to(ids[better], (len(q), int(better.sum())))], 1)
        best = np.lexsort((both, -scores))[:, : self.k]
        self.scores[q], self.ids[q] = np.take_along_axis(scores, best, 1), np.take_along_axis(both, best, 1)

    def search(self, data: np.ndarray, ids: np.ndarray) -> None:
        """Take in the best of a block of data, the most promising nodes first."""
        todo = [(self.tree, cover_tree(data))]
        while todo:
            q, d = todo.pop()
            # No product of two points in the balls exceeds this (with room for rounding).
            size = np.sqrt((q.centre**2).sum()), np.sqrt((d.centre**2).sum())
            most = q.centre @ d.centre + size[0] * d.radius + size[1] * q.radius + q.radius * d.radius
            if most * (1 + 1e-9 * np.sign(most)) + 1e-6 < self.scores[q.rows, -1].min():
                continue
            if not q.children and not d.children:
                self._compare(q.rows, data[d.rows], ids[d.rows])
            elif d.children and (d.radius >= q.radius or not q.children):
                todo += sorted(((q, c) for c in d.children), key=lambda p: q.centre @ p[1].centre)
            else:
                todo += [(c, d) for c in q.children]


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` (id, vector) as blocks of about ``size`` rows: ``name``, ids, vectors."""
    n = max(1, -(-rows.count() // size))
    block = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)
    packed = rows.groupBy(block).agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    return packed.select(name, F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_values")), n


def best_matches(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner product with each query.

    Both have ``id`` and ``vector``, an array of numbers of one length. A row
    with the query's own id is no match. Returns ``query_id``, ``rank`` from 1,
    ``id`` and ``score``; ties go to the smaller id, and with fewer than ``k``
    candidates all are returned.
    """
    asked, n = _blocks(queries, QUERY_BLOCK, "q")
    stored, _ = _blocks(data, DATA_BLOCK, "d")
    # Each block of data goes once to every block of queries.
    met = stored.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).join(asked, "q")
    met = met.repartition("q", "d").sortWithinPartitions("q", "d")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                column = lambda name: batch.column(name)[i].values.to_numpy(zero_copy_only=False)
                if block != batch.column("q")[i].as_py():
                    if best is not None:
                        yield _found(best)
                    block, ids = batch.column("q")[i].as_py(), column("q_ids")
                    best = BestMatches(ids, column("q_values").astype(float).reshape(len(ids), -1), k)
                ids = column("d_ids")
                best.search(column("d_values").astype(float).reshape(len(ids), -1), ids)
        if best is not None:
            yield _found(best)

    found = met.mapInArrow(search, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _found(best: BestMatches) -> pa.RecordBatch:
    q, at = np.nonzero(np.isfinite(best.scores))
    columns = [pa.array(best.query_ids[q]), pa.array(best.ids[q, at]), pa.array(best.scores[q, at])]
    return pa.RecordBatch.from_arrays(columns, names=["query_id", "id", "score"])


def scaled(embedding: str = "embedding") -> Column:
    """Each component times 256, rounded down."""
    return F.expr(f"transform({embedding}, x -> floor(256 * double(x)))")


def top_matches_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    bad = "x -> x is null or isnan(x) or abs(x) = double('infinity')"
    rows = read(spark, folder, "embeddings").where(f"embedding is not null and not exists(embedding, {bad})")
    data = rows.select(F.col("vec_id").alias("id"), scaled().alias("vector"))
    found = best_matches(data.where("id % 50 = 0"), data, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score"))
