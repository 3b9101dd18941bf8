"""Find and mask personal data with patterns and a trained character tagger.

Fixed patterns state the sure cases. A bidirectional LSTM with CRF transitions,
trained on labelled spans, reads every text too and adds what patterns miss,
such as a phone number without its plus sign or an address written with "at"
and "dot". Its spans must hold the right number of digits and may not overlap
a pattern's span.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.llm.pii_patterns import CHECKS, KINDS, Span, pattern_spans
from batchwise.llm.pii_tagger import Reader, Tagger, classes_of, fit
from batchwise.llm.shared import read, text_slices

#: Documents whose text serves as the surroundings of training spans, at most.
SAMPLE_DOCUMENTS = 1_000
EXAMPLES = 8_000
EXAMPLE_CHARS = 96

# An address as people spell it out: a name, "at", and parts of a host joined by "dot".
_MAILBOX = re.compile(r"[\w.%+-]+ ?(?:@| at |\(at\)|\[at\]) ?[\w-]+(?:(?: dot | ?\(dot\) ?| ?\[dot\] ?|\.)[\w-]+)+", re.I)

#: A number with the signs that people put into it.
_NUMBER = re.compile(r"(?:\+|\()?[0-9](?:[ ().+-]{0,2}[0-9])+")
#: Characters around a tagger's span in which its edges are looked for.
NEARBY = 48


def invented_span(kind: str, rng: random.Random, words: Sequence[str] = ()) -> str:
    """Made-up personal data of one kind, now and then in a form patterns miss.

    Half the names in addresses are taken from ``words``, if there are any.
    """
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    letters = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9)))
    word = lambda: rng.choice(words) if words and rng.random() < 0.5 else letters()
    if kind == "email":
        # Patterns find the usual form, so most are spelled out.
        at, dot = rng.choice([("@", "."), *[(" at ", " dot ")] * 4, (" (at) ", " dot "), (" (at) ", ".")])
        name = word() + rng.choice(["", "", "", "." + word(), "." + digits(2), "_" + word()])
        return name + at + dot.join([word() for _ in range(rng.randint(1, 2))] + [rng.choice(["com", "org", "net", "de"])])
    if kind == "ip":
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        gap = rng.choice(["", "", " ", "-"])
        return gap.join(digits(4) for _ in range(4))
    area, a, b = digits(3), digits(3), digits(4)
    shape = rng.choice(["+1 ({}) {}-{}", "+1 ({}) {}-{}", "({}) {}-{}", "+49 {} {}{}", "+1-{}-{}-{}", "+1 {} {} {}", "{}-{}-{}"])
    return shape.format(area, a, b)


def labelled_examples(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``texts`` as character classes, with the tags of their spans.

    Spans that patterns find keep their labels; into every other piece a
    made-up span is put, so that each kind has examples whatever the texts hold.
    """
    rng = random.Random(seed)
    x, y = np.zeros((2, EXAMPLES, EXAMPLE_CHARS), np.uint8)
    near = [(t, s) for t in texts for _, s, _ in pattern_spans(t)]
    words = sorted({w for t in texts for w in re.findall(r"\b[a-z]{2,12}\b", t)})
    for i in range(EXAMPLES):
        text, at = (rng.choice(near) if i % 4 == 1 and near else (rng.choice(texts), None)) if texts else ("", 0)
        a = max(0, (rng.randrange(len(text) + 1) if at is None else at) - rng.randrange(EXAMPLE_CHARS))
        piece, spans = text[a : a + EXAMPLE_CHARS], []
        if i % 2 == 0:
            kind, gap = rng.choice([*KINDS, "email"]), piece.rfind(" ", 0, rng.randrange(EXAMPLE_CHARS)) + 1
            new = invented_span(kind, rng, words)
            piece = piece[:gap] + new + rng.choice([" ", " ", ". ", ", ", "\n", ""]) + piece[gap:]
            spans = [(kind, gap, gap + len(new))]
        # Patterns look at more text than the piece, so a span cut at its end keeps its label.
        found = [(k, s - a, e - a) for k, s, e in pattern_spans(text[max(0, a - 64) : a + 160])] if not spans else []
        shift = min(a, 64) if not spans else 0
        spans = spans or [(k, s + a - shift, e + a - shift) for k, s, e in found]
        piece = piece[:EXAMPLE_CHARS]
        x[i, : len(piece)] = classes_of(piece)
        for kind, s, e in spans:
            y[i, max(0, s) : max(0, min(e, len(piece)))] = KINDS.index(kind) + 1
    return x, y


def train(docs: DataFrame, seed: int = 0) -> Tagger:
    """Train a tagger on the texts of ``SAMPLE_DOCUMENTS`` documents, chosen by a hash.

    Only pieces of up to 2,000 characters of them come to the driver.
    """
    ids = docs.where("length(text) > 0").select("doc_id", F.xxhash64("doc_id", F.lit(seed)).alias("h"))
    chosen = ids.orderBy("h", "doc_id").limit(SAMPLE_DOCUMENTS).select("doc_id").distinct().collect()
    # Bounded by SAMPLE_DOCUMENTS ids, so this side is safe to broadcast.
    picked = docs.sparkSession.createDataFrame(chosen, "doc_id bigint")
    start = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.greatest(F.length("text") - 2000, F.lit(1))).cast("int") + 1
    pieces = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        "doc_id", F.substring(F.col("text"), start, F.lit(2000)).alias("piece")
    )
    texts = [r.piece for r in pieces.orderBy("doc_id", "piece").limit(SAMPLE_DOCUMENTS).collect() if r.piece]
    return fit(*labelled_examples(texts, seed), seed=seed)


def completed(text: str, span: Span) -> Span | None:
    """What the tagger meant by ``span``, if it passes the exact check of its kind.

    The tagger may miss an edge by a few characters or a word, so the whole
    address or number that its span touches is looked for nearby.
    """
    kind, start, end = span
    shape = _MAILBOX if kind == "email" else _NUMBER
    for found in shape.finditer(text, max(0, start - NEARBY), min(len(text), end + NEARBY)):
        if found.start() < end and found.end() > start:
            exact = kind == "email" or CHECKS[kind](found[0]) and (kind != "ip" or found[0].count(".") == 3)
            return (kind, found.start(), found.end()) if exact else None
    return None


def tagged_spans(text: str, tags: np.ndarray) -> list[Span]:
    """Runs of equal tags, without white space and punctuation at their ends."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
    out = []
    for a, b in zip(edges, edges[1:]):
        if tags[a]:
            raw = text[a:b]
            start = a + len(raw) - len(raw.lstrip(" \t\r\n.,;:-"))
            end = b - (len(raw) - len(raw.rstrip(" \t\r\n.,;:-")))
            if end > start:
                out.append((KINDS[tags[a] - 1], start, end))
    return out


def all_spans(texts: list[str], reader: Reader) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and those with the tagger's additions."""
    order = {k: i for i, k in enumerate(KINDS)}
    for text, tags in zip(texts, reader.tags(texts)):
        base = pattern_spans(text)
        found = {s for t in tagged_spans(text, tags) if (s := completed(text, t))} if tags.any() else ()
        added = [s for s in found if all(s[2] <= a or s[1] >= b for _, a, b in base)]
        yield base, sorted(base + added, key=lambda s: (order[s[0]], s[1])) if added else base


def find(docs: DataFrame, model: Tagger) -> DataFrame:
    """``doc_id``, the patterns' spans and all spans of every row of ``docs``.

    Spans are (kind, start, end) in characters, the end not included. Null and
    empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        named = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
        for rows, texts in text_slices(batches):
            base, spans = zip(*all_spans(texts, reader))
            columns = [rows.column("doc_id"), *(pa.array(map(named, x), kind) for x in (base, spans))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "base", "spans"])

    span = "array<struct<kind: string, start: int, end: int>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, base {span}, spans {span}")


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind; of overlapping ones the first counts."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def mask(docs: DataFrame, model: Tagger) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``<email>``, ``<ip>``, ``<card>`` or ``<phone>``.

    Null texts stay null. All columns and rows stay; ``n_chars``, if there is
    one, follows the new text.
    """
    rest = [c for c in docs.columns if c != "text"]
    source = docs.select(*rest, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for rows, texts in text_slices(batches):
            new = [masked(t, spans) for t, (_, spans) in zip(texts, all_spans(texts, reader))]
            blank = rows.column(rows.num_columns - 1).is_null().to_pylist()
            column = pa.array([None if b else t for t, b in zip(new, blank)], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], column], names=rows.schema.names)

    done = source.mapInArrow(run, source.schema)
    if "n_chars" in rest:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(*docs.columns)


def _digest(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sure cases of personal data per document and list all that was found."""
    docs = read(spark, folder, "documents")
    found = find(docs, train(docs))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(F.expr(_digest("base")), 256).alias("base_sha256"), F.expr(_digest("spans")).alias("spans")
    )
