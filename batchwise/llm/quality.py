"""Quality scores from how well good and bad text compress a document.

Two zstandard dictionaries are trained, one from pieces of text labelled good
and one from pieces labelled bad. Each document is compressed piece by piece
with both. The difference of the two sizes, divided by their sum, becomes a
probability through a logistic curve fitted on documents that the dictionaries
have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.llm.shared import read, text_slices

#: Characters compressed at a time, so that the dictionary counts in long texts too.
PIECE_CHARS = 512
DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Labelled documents of each class from which a model is fitted, at most.
SAMPLE_DOCUMENTS = 3_000
#: Pieces of each class from which its dictionary is trained, at most.
SAMPLE_PIECES = 4_000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and the curve ``1 / (1 + exp(-(slope * x + offset)))``."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL)
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)


def size_differences(texts: list[str], good, bad) -> np.ndarray:
    """(bad size - good size) / (bad size + good size) of each text, 0 if empty."""
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        pieces = [text[a : a + PIECE_CHARS].encode() for a in range(0, len(text), PIECE_CHARS)]
        g = sum(len(good.compress(p)) for p in pieces)
        b = sum(len(bad.compress(p)) for p in pieces)
        out[i] = (b - g) / max(1, b + g)
    return out


def _with_difference(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the size difference of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = _compressor(model.good), _compressor(model.bad)
        for rows, texts in text_slices(batches):
            found = pa.array(size_differences(texts, good, bad))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], found], names=[*rows.schema.names[:-1], "x"])

    rest = [c for c in docs.columns if c != "text"]
    source = docs.select(*rest, "text")
    return source.mapInArrow(run, source.select(*rest).schema.add("x", "double"))


def _logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a slight pull towards 0."""
    weight = weight / weight.mean()
    scale = x.std() or 1.0
    design = np.stack([x / scale, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (weight * p * (1 - p) + 1e-9)[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weight * (y - p)) - 1e-3 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, seed: int = 0) -> QualityModel:
    """Fit a model from ``labels`` (doc_id, quality 0 or 1) and the documents' texts.

    A sample of ``SAMPLE_DOCUMENTS`` of each class, chosen by a hash of the id,
    is enough whatever the size of the corpus; three quarters of it train the
    dictionaries and the rest fit the curve. There each class weighs as much as
    it does among all labels, so scores don't shift with the size of the corpus.
    Labels without a document or with a null are ignored. If a class has no text
    to learn from, the model can't tell texts apart and scores all of them 0.5.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality", order.alias("h"))
    picked = [
        known.where(F.col("quality") == q).orderBy("h", "doc_id").limit(SAMPLE_DOCUMENTS).toPandas() for q in (0, 1)
    ]
    total = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    # Labels for which each sampled one stands.
    stands_for = {q: total.get(q, 0) / max(1, len(part)) for q, part in enumerate(picked)}
    # At most twice SAMPLE_DOCUMENTS ids, so this side is safe to broadcast.
    rows = [(int(r.doc_id), int(r.quality), r.h % 4 == 0) for part in picked for r in part.itertuples()]
    chosen = docs.sparkSession.createDataFrame(rows, "doc_id bigint, quality int, later boolean")
    texts = docs.select("doc_id", "text").where("length(text) > 0").join(F.broadcast(chosen), "doc_id")

    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / PIECE_CHARS).cast("int"))
    pieces = texts.where("not later").select("doc_id", "quality", "text", F.explode(starts).alias("i"))
    piece = F.substring(F.col("text"), F.col("i") * PIECE_CHARS + 1, F.lit(PIECE_CHARS))
    pieces = pieces.select("quality", "doc_id", "i", piece.alias("piece"), F.xxhash64("doc_id", "i").alias("h"))
    dictionaries = []
    for q in (1, 0):
        sample = pieces.where(F.col("quality") == q).orderBy("h", "doc_id", "i").limit(SAMPLE_PIECES).collect()
        if not sample:
            return QualityModel(b"", b"", slope=0.0)
        dictionaries.append(_dictionary([r.piece.encode() for r in sample]))
    model = QualityModel(*dictionaries)
    seen = _with_difference(texts.where("later").select("quality", "text"), model).toPandas()
    if seen.quality.nunique() < 2:
        return QualityModel(*dictionaries, slope=50.0)
    weight = seen.quality.map(stands_for).to_numpy(float)
    return QualityModel(*dictionaries, *_logistic_fit(seen.x.to_numpy(), seen.quality.to_numpy(float), weight))


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; few samples are repeated until training accepts them."""
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 4))
    for times in (1, 8, 64, 512):
        try:
            return zstandard.train_dictionary(size, samples * times).as_bytes()
        except zstandard.ZstdError:
            continue
    raise ValueError("too little labelled text to train a dictionary")


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every row of ``docs``.

    Whole texts count. A null or empty text gets the score of a text that both
    dictionaries compress equally well. Repeated rows get the same score.
    """
    found = _with_difference(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _probability(model).alias("score"))


def _probability(model: QualityModel) -> Column:
    return 1 / (1 + F.exp(-(F.col("x") * model.slope + model.offset)))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with their own columns."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    kept = _with_difference(packed, model).where(_probability(model) >= threshold)
    return kept.select("row.*")


def in_held_out_fold() -> Column:
    """Whether a document belongs to the third that no model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw the held-out third of the labels."""
    docs = read(spark, folder, "documents")
    model = fit(docs, read(spark, folder, "labels").where(~in_held_out_fold()))
    return score(docs, model).select(
        "doc_id",
        F.coalesce(in_held_out_fold(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
