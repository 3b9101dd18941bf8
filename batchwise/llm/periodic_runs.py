"""Find and collapse stretches of text in which the same words come again and again.

A run is a stretch of words with period q: words q apart are equal, at least
four times over. Texts are laid out in overlapping tiles. One tile size serves
all short periods, and each further octave of periods has tiles twice as long,
so every run lies whole in one tile or is cut where tiles overlap by enough to
join its pieces. Tiles are solved on their own; only the intervals found are
shuffled, by document and period, and stitched.

In a tile, an octave of periods takes one pass: whether the block of words at a
boundary is repeated further on, at which distances, and how far from the
boundary the words go on agreeing, in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwise.llm.shared import text_slices

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words of the shortest tiles. They serve periods up to a sixteenth of it.
TILE = 1 << 16
#: Words of short texts that are solved together.
TOGETHER = 1 << 18

FRAGMENTS = "doc_id bigint, text_hash bigint, period bigint, start bigint, stop bigint"
RUNS = "array<struct<start: bigint, period: bigint, length: bigint>>"


def words_of(text: str) -> list[bytes]:
    """The words of a text: what spaces, tabs and line breaks part."""
    return text.encode().split()


def tiles(n: int, tile: int = TILE) -> Iterator[tuple[int, int, int, int]]:
    """Tiles for a text of ``n`` words: shortest period, first longer one, first word, end.

    Neighbours overlap by four times the longest period.
    """
    low, high = 1, tile // 16
    while True:
        first = 0
        while True:
            yield low, high, first, min(n, first + 16 * high)
            if first + 16 * high >= n:
                break
            first += 12 * high
        low, high = high, 2 * high
        if LEAST_PERIODS * low > n:
            return


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two equally long arrays are equal."""
    differ = a != b
    return int(differ.argmax()) if differ.any() else len(a)


def find_runs(words: np.ndarray, high: int) -> list[tuple[int, int, int]]:
    """All runs with a period below ``high`` in a tile of word hashes: (period, start, stop).

    A run may also be reported with a multiple of its smallest period.
    """
    n, found = len(words), []
    # The period and the end of a run found before that covers each word.
    period, end = np.zeros(n, np.int64), np.zeros(n, np.int64)
    block, size = words, 1  # block[i] identifies the words from i to i + size
    while size < high and LEAST_PERIODS * size <= n:
        boundary = np.repeat(block[::size], size)[: len(block) - size]
        at = np.flatnonzero(block[size:] == boundary) + size
        start = (at // size - 1) * size
        p = at - start
        # Inside a run whose period divides p there is nothing new.
        known = period[start]
        fresh = (known == 0) | (p % np.maximum(known, 1) != 0) | (at + size > end[start])
        order = np.lexsort((start[fresh], p[fresh]))
        start, p = start[fresh][order], p[fresh][order]
        chains = np.flatnonzero(np.append(True, (np.diff(p) != 0) | (np.diff(start) != size)))
        blocks = np.diff(np.append(chains, len(p)))
        # Every run holds two whole blocks in a row, and five where blocks are single words.
        for i in np.flatnonzero(blocks >= (2 if size > 1 else LEAST_WORDS - 1)) if len(p) else ():
            q, a = int(p[chains[i]]), int(start[chains[i]])
            b = a + int(blocks[i]) * size
            a -= _agreement(words[max(0, a - size) : a][::-1], words[max(0, a - size) + q : a + q][::-1])
            stop = min(n - q, b + size)
            b += q + _agreement(words[b:stop], words[b + q : stop + q])
            if b - a >= max(LEAST_WORDS, LEAST_PERIODS * q):
                found.append((q, a, b))
                period[a:b], end[a:b] = q, b
        if len(block) > size:
            mixed = block[:-size] * np.uint64(0x9E3779B97F4A7C15) + block[size:]
            mixed ^= mixed >> np.uint64(32)
            mixed *= np.uint64(0xD6E8FEB86659FD93)
            block = mixed ^ (mixed >> np.uint64(29))
        size *= 2
    return found


def _solved(pieces: list[tuple[int, int, np.ndarray]], low: int, high: int) -> Iterator[tuple[int, int, int, int]]:
    """Runs (document, period, start, stop) of tiles (document, first word, hashes) solved together."""
    # Adding a number of its own to each tile keeps words of different tiles apart.
    sizes = [len(w) for _, _, w in pieces]
    apart = np.arange(len(pieces), dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
    words = np.concatenate([w for _, _, w in pieces]) + np.repeat(apart, sizes)
    bounds = np.cumsum([0, *sizes])
    for period, start, stop in find_runs(words, high):
        i = int(np.searchsorted(bounds, start, "right")) - 1
        document, first, _ = pieces[i]
        if period >= low:
            yield document, period, first + start - int(bounds[i]), first + stop - int(bounds[i])


def _fragments(batches: Iterator[pa.RecordBatch], tile: int = TILE) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        found: list[tuple[int, int, int, int]] = []
        waiting: list[tuple[int, int, np.ndarray]] = []
        size = 0
        for document, text in enumerate(texts):
            words = words_of(text)
            hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
            for low, high, first, last in tiles(len(words), tile) if len(words) >= LEAST_WORDS else ():
                piece = (document, first, hashes[first:last])
                if low > 1:
                    found += _solved([piece], low, high)
                    continue
                waiting.append(piece)
                size += last - first
                if size >= TOGETHER:
                    found += _solved(waiting, low, high)
                    waiting, size = [], 0
        if waiting:
            found += _solved(waiting, 1, tile // 16)
        if found:
            document, period, start, stop = (pa.array(v, pa.int64()) for v in zip(*found))
            keys = [rows.column(name).take(document) for name in ("doc_id", "text_hash")]
            yield pa.RecordBatch.from_arrays([*keys, period, start, stop], names=["doc_id", "text_hash", "period", "start", "stop"])


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))


def periodic_runs(documents: DataFrame, tile: int = TILE) -> DataFrame:
    """The runs of each text of ``documents`` (``doc_id``, ``text``) that has any.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text, which tells
    texts with one id or none apart) and ``runs``: first word, smallest period
    and number of words, in this order. A run is as long as it can be, with
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods at least. ``tile`` is the
    number of words in the shortest tiles, 64 at least.
    """
    pieces = _keyed(documents).mapInArrow(lambda batches: _fragments(batches, tile), FRAGMENTS).distinct()
    text = ["doc_id", "text_hash"]
    before = Window.partitionBy(*text, "period").orderBy("start", "stop")
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    # Pieces of one run share at least a period of words; different runs never do.
    new = F.coalesce(F.col("start") + F.col("period") > F.col("reached"), F.lit(True)).cast("int")
    numbered = pieces.withColumn("reached", reached).withColumn("run", F.sum(new).over(before))
    whole = numbered.groupBy(*text, "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    smallest = whole.groupBy(*text, "start", "stop").agg(F.min("period").alias("period"))
    run = F.struct("start", "period", (F.col("stop") - F.col("start")).alias("length"))
    return smallest.groupBy(*text).agg(F.sort_array(F.collect_list(run)).alias("runs"))


def _kept(words: list[bytes], runs: list[dict[str, int]]) -> str:
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep)] if runs else words).decode()


def collapse_runs(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Reduce each run to its first period: ``doc_id``, ``text`` and its former ``runs``.

    ``runs`` comes from ``periodic_runs`` of the same documents. A word goes if
    any run holds it after that run's first period. The words left are joined by
    single spaces. Null and empty texts become empty, with an empty array of
    runs. Every row is kept, also repeated ones and ones without an id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            own = rows.column("runs").to_pylist()
            kept = [_kept(words_of(text), r) for text, r in zip(texts, own)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(kept, pa.string()), rows.column("runs")], names=["doc_id", "text", "runs"])

    d, r = _keyed(documents).alias("d"), runs.alias("r")
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & F.col("d.text_hash").eqNullSafe(F.col("r.text_hash"))
    joined = d.join(r, same, "left").select("d.doc_id", "d.text", F.coalesce("r.runs", F.array().cast(RUNS)).alias("runs"))
    return joined.mapInArrow(run, f"doc_id bigint, text string, runs {RUNS}")


def run_report(collapsed: DataFrame) -> DataFrame:
    """Each document's number of runs, its most often repeated one, and digests.

    ``collapsed`` comes from ``collapse_runs``. ``start``, ``length``, ``period``
    and ``exponent_milli`` (a thousand times length by period, rounded down)
    describe the run with the most periods, the first of equal ones; they are
    null without runs. The digests are SHA-256 of the runs and of the text.
    """
    best = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as periods, -r.start as start, -r.period as period, r.length as length)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapsed.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
