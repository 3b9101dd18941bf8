"""Approximate nearest neighbours by beam search in pruned graphs.

Vectors are dealt into shards, and each shard becomes a directed graph of its
distinct vectors. Vectors join a graph in growing groups: a search among those
already there proposes neighbours, and pruning keeps the ones that no kept
neighbour is much closer to, so edges lead in all directions. A query walks
each shard's graph from its centre along a beam of the nearest vectors seen.

The graphs are a table with one row per shard, which can be stored and searched
again. All searches of a group advance together in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwise.llm.near_vectors import matrix, usable
from batchwise.llm.shared import read, staged

#: Vectors of a shard and queries of a block, about; they bound the memory of a task.
SHARD_ROWS, QUERY_BLOCK = 16_384, 16_384
#: Edges that leave a vector, at most.
DEGREE = 32
#: Vectors kept in view while a graph is built, and while it is asked.
BUILD_BEAM, SEARCH_BEAM = 48, 160
#: Points from which a walk starts: the most central one and others at random.
STARTS = 32
#: A neighbour is dropped if a kept one is closer to it by this factor.
RELAXATION = 1.2
#: Vectors that join a graph, or search it, in one go.
GROUP = 1024
#: Vectors of each beam from which a step goes on.
STEP = 4

GRAPH_SCHEMA = "shard int, ids array<bigint>, nodes array<int>, points array<double>, edges array<int>"


@dataclass
class Graph:
    """Distinct points and the edges between them; -1 stands for no edge.

    Searches start from the first points. Only the first ``reach`` have joined so far.
    """

    points: np.ndarray
    edges: np.ndarray
    reach: int

    def __post_init__(self) -> None:
        # Walks compare rounded values; results are measured in full precision.
        self._near = self.points.astype(np.float32)
        self._squares = np.einsum("ij,ij->i", self._near, self._near)

    def _distances(self, targets: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances, less the targets' own squares, from each target to its row of ``nodes``."""
        return self._squares[nodes] - 2 * np.matmul(self._near[nodes], targets[:, :, None])[:, :, 0]

    def search(self, targets: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` nearest points found for each target, nearest first, padded with -1."""
        targets = targets.astype(np.float32)
        rows = np.arange(len(targets))
        beam = np.full((len(targets), width), -1)
        starts = min(STARTS, width, self.reach)
        beam[:, :starts] = np.arange(starts)
        away = np.full(beam.shape, np.inf, np.float32)
        away[:, :starts] = self._distances(targets, beam[:, :starts])
        opened = beam < 0
        seen = np.zeros((len(targets), len(self.points) + 1), bool)  # the last column is for -1
        seen[:, :starts] = seen[:, -1] = True
        while len(rows := rows[~opened[rows].all(1)]):
            next_up = np.argsort(np.where(opened[rows], np.inf, away[rows]), 1, kind="stable")[:, :STEP]
            closed = ~np.take_along_axis(opened[rows], next_up, 1)
            opened[rows[:, None], next_up] = True
            found = self.edges[np.where(closed, beam[rows[:, None], next_up], -1)]
            found[~closed] = -1
            found = np.sort(found.reshape(len(rows), -1), 1)
            fresh = ~seen[rows[:, None], found]
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            seen[rows[:, None], found] = True
            # Most points met are known already, so only the new ones are measured.
            found = np.take_along_axis(found, np.argsort(~fresh, 1, kind="stable")[:, : max(1, fresh.sum(1).max())], 1)
            new = np.arange(found.shape[1]) < fresh.sum(1)[:, None]
            distance = np.where(new, self._distances(targets[rows], found), np.inf)
            both = np.concatenate([away[rows], distance], 1)
            best = np.argsort(both, 1, kind="stable")[:, :width]
            beam[rows] = np.take_along_axis(np.concatenate([beam[rows], np.where(new, found, -1)], 1), best, 1)
            opened[rows] = np.take_along_axis(np.concatenate([opened[rows], ~new], 1), best, 1)
            away[rows] = np.take_along_axis(both, best, 1)
        return beam

    def prune(self, nodes: np.ndarray, proposed: np.ndarray) -> None:
        """Give each of ``nodes`` its edges, chosen from its row of ``proposed`` (-1: none)."""
        missing = (proposed < 0) | (proposed == nodes[:, None])
        away = np.where(missing, np.inf, self._distances(self._near[nodes], proposed) + self._squares[nodes][:, None])
        order = np.argsort(away, 1, kind="stable")
        proposed, away = np.take_along_axis(proposed, order, 1), np.take_along_axis(away, order, 1)
        near = self._near[proposed]
        squares = self._squares[proposed]
        between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(near, near.transpose(0, 2, 1))
        covered = RELAXATION**2 * between <= away[:, None, :]
        left, every = np.isfinite(away), np.arange(len(nodes))
        self.edges[nodes] = -1
        for k in range(self.edges.shape[1]):
            rows = every[left.any(1)]
            if not len(rows):
                break
            first = left[rows].argmax(1)
            self.edges[nodes[rows], k] = proposed[rows, first]
            left[rows] &= ~covered[rows, first]
            left[rows, first] = False


def _incoming(sources: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The targets of ``edges`` and, padded with -1, the sources that lead to each."""
    source, target = np.repeat(sources, edges.shape[1]), edges.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    nodes, starts, sizes = np.unique(target[order], return_index=True, return_counts=True)
    lists = np.full((len(nodes), sizes.max(initial=0)), -1)
    place = np.arange(len(order)) - np.repeat(starts, sizes)
    lists[np.repeat(np.arange(len(nodes)), sizes), place] = source[order]
    return nodes, lists


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[Graph, np.ndarray]:
    """A graph of distinct points, the most central one first, and each point's node in it."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(points))
    first = ((points[order] - points.mean(0)) ** 2).sum(1).argmin()
    order[[0, first]] = order[[first, 0]]
    graph = Graph(points[order], np.full((len(points), DEGREE), -1), reach=1)
    while graph.reach < len(points):
        new = np.arange(graph.reach, min(len(points), 2 * graph.reach, graph.reach + GROUP))
        graph.prune(new, graph.search(graph.points[new], BUILD_BEAM))
        nodes, sources = _incoming(new, graph.edges[new])
        # Centres of a crowd have many new sources, so a few nodes at a time.
        for a in range(0, len(nodes), 256):
            some, lists = nodes[a : a + 256], sources[a : a + 256]
            lists = lists[:, (lists >= 0).any(0)]
            for b in range(0, lists.shape[1], BUILD_BEAM):
                graph.prune(some, np.concatenate([graph.edges[some], lists[:, b : b + BUILD_BEAM]], 1))
        graph.reach = int(new[-1]) + 1
    return graph, np.argsort(order)


def neighbour_graphs(vectors: DataFrame) -> DataFrame:
    """One graph per shard of ``vectors`` (``vec_id``, ``embedding``), to store and to search.

    Each row holds a shard's ``ids`` with the ``nodes`` they lie on, and the
    nodes' ``points`` and ``edges``. Equal vectors share a node. Vectors that are
    null, zero or hold null or non-finite components, and rows without an id, are
    left out. All vectors need the same length.
    """
    good = usable(vectors.select("vec_id", "embedding").where("vec_id is not null"))
    shards = max(1, -(-good.count() // SHARD_ROWS))
    dealt = good.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))

    def build(rows: pa.Table) -> pa.Table:
        x = matrix(rows.column("embedding").combine_chunks())
        distinct, node = np.unique(x, axis=0, return_inverse=True)
        graph, places = build_graph(distinct)
        lists = [rows.column("vec_id").to_numpy(), places[node.ravel()].astype(np.int32), graph.points.ravel(), graph.edges.ravel().astype(np.int32)]
        return pa.table({"shard": rows.column("shard").slice(0, 1), **{n: pa.array([v]) for n, v in zip(("ids", "nodes", "points", "edges"), lists)}})

    return dealt.groupBy("shard").applyInArrow(build, GRAPH_SCHEMA)


def _nearest(graph: Graph, ids: np.ndarray, nodes: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest ids of one shard for each query, by exact distances."""
    # Each node's ids in ascending order; only its first ones can be among the k nearest.
    order = np.lexsort((ids, nodes))
    ids, starts = ids[order], np.searchsorted(nodes[order], np.arange(len(graph.points) + 1))
    found = []
    for a in range(0, len(queries), GROUP):
        beam = graph.search(queries[a : a + GROUP], SEARCH_BEAM + k)
        q, at = np.nonzero(beam >= 0)
        node = beam[q, at]
        distance = np.sqrt(((graph.points[node] - queries[a + q]) ** 2).sum(1))
        many = np.minimum(starts[node + 1] - starts[node], k + 1)
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        q, distance, vec = np.repeat(a + q, many), np.repeat(distance, many), ids[np.repeat(starts[node], many) + place]
        other = vec != query_ids[q]
        q, distance, vec = q[other], distance[other], vec[other]
        order = np.lexsort((vec, distance, q))
        rank = np.arange(len(q)) - np.searchsorted(q[order], q[order])
        order = order[rank < k]
        found.append((query_ids[q[order]], vec[order], distance[order]))
    return pa.table({name: np.concatenate(v) for name, v in zip(("query_id", "vec_id", "score"), zip(*found))})


def nearest_neighbours(graphs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance, as far as the graphs lead to them.

    ``graphs`` comes from ``neighbour_graphs``; ``queries`` has ``vec_id`` and
    ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``
    (the distance), nearest first and ties by ascending id. A vector with the
    query's own id is no neighbour. Queries that have no place in a graph get no
    rows; repeated ones are asked once.
    """
    asked = usable(queries.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where("vec_id is not null")).distinct()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    shards = graphs.select("shard").withColumnRenamed("shard", "s").groupBy().agg(F.collect_set("s").alias("shards"))
    placed = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    # Every query goes to every shard.
    placed = placed.join(F.broadcast(shards)).select(F.explode("shards").alias("shard"), "block", "vec_id", "embedding")

    def search(graph_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not graph_rows.num_rows or not query_rows.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        own = lambda name: graph_rows.column(name).combine_chunks().flatten().to_numpy()
        x = matrix(query_rows.column("embedding").combine_chunks())
        points = own("points").reshape(-1, x.shape[1])
        graph = Graph(points, own("edges").reshape(len(points), -1).astype(np.int64), reach=len(points))
        return _nearest(graph, own("ids"), own("nodes"), query_rows.column("vec_id").to_numpy(), x, k)

    pairs = graphs.select("*", each_block).groupBy("shard", "block").cogroup(placed.groupBy("shard", "block"))
    found = pairs.applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(staged(neighbour_graphs(vectors), "neighbour-graphs"), vectors.where("vec_id % 100 = 0"), k=10)
