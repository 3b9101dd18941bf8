"""Ranked lexical search: the best documents for each item, by dense matrix products.

Documents are read once and reduced to counts of the items' terms. A term's
impact grows with its count and shrinks with the document's length. Tiles of the
items' weights are then multiplied with tiles of the documents' impacts. All
numbers are integers, and tiles are cut so that no sum in a product reaches
2**53, so the products of doubles are exact and equal scores really are equal.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwise.llm.shared import read, staged, text_slices

#: Items that are looked up in one pass over the documents.
ITEM_BLOCK = 1024
#: Terms and documents of a tile, which bound the memory of a task.
TILE_TERMS, TILE_DOCUMENTS = 4096, 512
#: Every impact is below this.
IMPACT_LIMIT = 10**6
#: Doubles hold all integers up to this one exactly.
EXACT = 2**53
#: Percentage of a document's length that counts towards its impacts.
LENGTH_SHARE = 25

# ASCII letters in lower case, digits and all bytes of other characters; anything else parts terms.
_FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.encode().translate(_FOLDED).split()


def count_terms(documents: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """How often each document holds each term of ``vocabulary``.

    Returns ``doc_id``, ``n`` (all its terms, repeats included), ``terms``
    (places in the vocabulary) and ``counts``, for documents with a term.
    """
    places = {term: i for i, term in enumerate(vocabulary)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sizes, starts, found, counts = [], [0], [], []
            for text in texts:
                words = terms(text)
                own = Counter(words)
                known = places.keys() & own.keys()
                found += [places[w] for w in known]
                counts += [own[w] for w in known]
                sizes.append(len(words))
                starts.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(v, pa.int32())) for v in (found, counts)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, counts array<int>").where("n > 0")


@dataclass(frozen=True)
class Tile:
    """Weights of the terms from ``first`` on: one row per item, one column per term."""

    first: int
    weights: np.ndarray

    def __len__(self) -> int:
        return self.weights.shape[1]


def weight_tiles(weights: np.ndarray, limit: int = EXACT) -> list[Tile]:
    """Cut a matrix of integer weights so that products with impacts stay exact.

    No item's weights in a tile, times ``IMPACT_LIMIT``, add up to ``limit`` or
    more. A term that is too heavy on its own is shared out over several tiles.
    """
    tiles, first, load = [], 0, 0
    heaviest = weights.max(0, initial=0)
    for i, heavy in enumerate(map(int, heaviest)):
        if i > first and ((load + heavy) * IMPACT_LIMIT >= limit or i - first == TILE_TERMS):
            tiles.append(Tile(first, weights[:, first:i].astype(float)))
            first, load = i, 0
        load += heavy
        most = (limit - 1) // IMPACT_LIMIT
        if heavy > most:
            for taken in range(0, heavy, most):
                tiles.append(Tile(i, np.clip(weights[:, i : i + 1] - taken, 0, most).astype(float)))
            first, load = i + 1, 0
    if first < weights.shape[1]:
        tiles.append(Tile(first, weights[:, first:].astype(float)))
    return tiles


class Best:
    """The ``k`` best documents of each item so far, equal scores by ascending id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in a tile of scores: a row per item, a column per document."""
        i, d = np.nonzero(scores >= self.least[:, None])
        if not len(i):
            return
        item = np.concatenate([self.item, i])
        doc = np.concatenate([self.doc, docs[d]])
        score = np.concatenate([self.score, scores[i, d]])
        order = np.lexsort((doc, -score, item))
        item, starts = item[order], np.searchsorted(item[order], np.arange(len(self.least)))
        rank = np.arange(len(item)) - starts[item]
        kept = order[rank < self.k]
        self.least[item[rank == self.k - 1]] = score[order[rank == self.k - 1]]
        self.item, self.doc, self.score = item[rank < self.k], doc[kept], score[kept]


def _search_block(items: Sequence[tuple[int, str]], documents: DataFrame, k: int) -> DataFrame:
    counted = [Counter(terms(text or "")) for _, text in items]
    vocabulary = sorted(set().union(*counted))
    index = staged(count_terms(documents, vocabulary), "term-counts")
    n_docs, n_terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    # One row per term of the items, whatever the number of documents.
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding]
    weights = np.zeros((len(items), len(vocabulary)), np.int64)
    places = {term: i for i, term in enumerate(vocabulary)}
    for row, own in zip(weights, counted):
        for term, n in own.items():
            row[places[term]] = n * rarity[places[term]]
    tiles, ids = weight_tiles(weights), np.array([i for i, _ in items], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), k)
        for batch in batches:
            for a in range(0, batch.num_rows, TILE_DOCUMENTS):
                rows = batch.slice(a, TILE_DOCUMENTS)
                column = lambda name: rows.column(name).to_numpy(zero_copy_only=False)
                flat = lambda name: rows.column(name).flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(rows.num_rows), rows.column("terms").value_lengths().to_numpy())
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * column("n") * n_docs // n_terms
                term, count = flat("terms"), flat("counts")
                impact = 10**9 * count // (1000 * count + 12 * length[doc])
                scores = np.zeros((len(ids), rows.num_rows), np.int64)
                for tile in tiles:
                    inside = (term >= tile.first) & (term < tile.first + len(tile))
                    impacts = np.zeros((len(tile), rows.num_rows))
                    impacts[term[inside] - tile.first, doc[inside]] = impact[inside]
                    scores += (tile.weights @ impacts).astype(np.int64)
                best.add(scores, column("doc_id"))
        yield pa.RecordBatch.from_arrays([pa.array(ids[best.item]), pa.array(best.doc), pa.array(best.score)], names=["item_id", "doc_id", "score"])

    return index.where("size(terms) > 0").mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")


def best_documents(items: DataFrame, documents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item best.

    ``items`` has ``item_id`` and ``text``, ``documents`` has ``doc_id`` and
    ``text``; other columns are ignored. Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, best first and equal scores by ascending id, with
    scores above 0 only. Items without a term, or without a match, have no rows.
    Null and empty texts hold no terms. Rows without an id take no part. A
    repeated document counts as often as it is there; of several rows with one
    ``item_id``, the one with the smallest text counts.
    """
    asked = items.where("item_id is not null").groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(F.min("text").alias("text"))
    blocks = -(-asked.count() // ITEM_BLOCK)
    found = documents.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if own:
            found = found.unionByName(_search_block([tuple(r) for r in own], documents, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(read(spark, folder, "benchmark"), read(spark, folder, "documents"), k=20)
