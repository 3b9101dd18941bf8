"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

Text is cut into words by the usual byte-level split rule, all texts of a
slice at once, from a table of character classes. Words not seen before are
encoded together: their symbols lie in one flat array, each round finds every
adjacent pair's merge rank by binary search over the sorted pair keys and
merges each word's lowest-ranked pair, until no word has a pair left to merge.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from batchwise.llm.shared import read, text_slices

VOCABULARY = "byte_bpe_50k.json"

#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000

_SPACE, _LETTER, _NUMBER, _OTHER, _END = range(5)
_NO_RANK = np.iinfo(np.int64).max


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in set(plain) else chr(next(spare)) for b in range(256)]


def _character_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            classes[code] = _LETTER
        elif kind == "N":
            classes[code] = _NUMBER
        elif kind == "Z":
            classes[code] = _SPACE
    classes[[9, 10, 11, 12, 13, 0x85]] = _SPACE
    return classes


class ByteBpe:
    """A byte-level BPE vocabulary that encodes and decodes lists of texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab: dict[str, int] = spec["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self._first = np.array([vocab[c] for c in _byte_characters()], np.int64)
        self._size = size
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._classes = _character_classes()
        self._known: dict[str, bytes] = {}

    # -- splitting ---------------------------------------------------------

    def _cuts(self, text: str, ends: np.ndarray) -> np.ndarray:
        """Word starts in texts that were joined with one character after each.

        ``ends`` are the places of those separators.
        """
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = self._classes[codes]
        kind[ends] = _END
        start = np.empty(len(kind), bool)
        start[0] = True
        np.not_equal(kind[1:], kind[:-1], out=start[1:])
        start[ends] = True
        start[ends[:-1] + 1] = True
        # The last space of a run goes with the word after it, if it is a plain
        # space; any other white space there is a word of its own.
        last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & (kind[1:] != _END))
        start[last] = True
        joined = last[codes[last] == 32] + 1
        start[joined] = False
        # English contractions: an apostrophe that begins a word takes 's, 't, 'm, 'd, 're, 've or 'll.
        mark = np.flatnonzero((codes[:-1] == 39) & start[:-1] & (kind[1:] == _LETTER))
        if len(mark):
            one = codes[mark + 1]
            two = codes[np.minimum(mark + 2, len(codes) - 1)]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
            start[mark[short | long] + 1] = False
            start[mark[short] + 2] = True
            start[mark[long] + 3] = True
        return np.flatnonzero(start)

    # -- encoding ----------------------------------------------------------

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        symbols = self._first[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        while len(symbols):
            pair = symbols[:-1] * self._size + symbols[1:]
            at = np.searchsorted(self._keys, pair)
            at[at == len(self._keys)] = 0
            found = (self._keys[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(found, self._ranks[at], _NO_RANK), _NO_RANK)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.append(first, len(symbols)))
            done = lowest == _NO_RANK
            if done.any():
                ids = symbols.astype("<u4").tobytes()
                for w, a, n in zip(owner[first[done]].tolist(), first[done].tolist(), sizes[done].tolist()):
                    out[w] = ids[4 * a : 4 * (a + n)]
            low = np.repeat(lowest, sizes)
            hit = np.flatnonzero((rank == low) & (rank != _NO_RANK))
            # In a run of overlapping hits ("aaaa"), every other one merges.
            fresh = np.append(True, np.diff(hit) > 1) if len(hit) else np.zeros(0, bool)
            run = np.maximum.accumulate(np.where(fresh, hit, 0)) if len(hit) else hit
            hit = hit[(hit - run) % 2 == 0]
            symbols[hit] = self._merged[rank[hit]]
            keep = np.repeat(~done, sizes)
            keep[hit + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        pieces, owner, fixed = [], [], {}
        for i, text in enumerate(texts):
            at = 0
            for m in self._special.finditer(text) if "<" in text or not self.special else ():
                pieces += [text[at : m.start()], ""]
                fixed[len(pieces) - 1] = np.array([self.special[m.group()]], "<u4").tobytes()
                owner += [i, i]
                at = m.end()
            pieces.append(text[at:])
            owner.append(i)
        joined = "\0".join(pieces) + "\0"
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        cuts = self._cuts(joined, ends)
        places = cuts.tolist()
        words = [joined[a:b] for a, b in zip(places, [*places[1:], len(joined)])]
        stops = np.searchsorted(cuts, ends).tolist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        fresh = list(set(words) - self._known.keys())
        self._known.update(zip(fresh, self._merge([w.encode("utf-8", "surrogatepass") for w in fresh])))
        ids = list(map(self._known.__getitem__, words))
        out: list[list[bytes]] = [[] for _ in texts]
        at = 0
        for p, stop in enumerate(stops):
            out[owner[p]] += [fixed[p]] if p in fixed else ids[at:stop]
            at = stop + 1
        return [b"".join(x) for x in out]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text of each sequence of ids, special tokens included."""
        of = self.token_bytes.__getitem__
        return [b"".join(map(of, np.frombuffer(x, "<u4").tolist())).decode("utf-8", "replace") for x in ids]


_LOADED: dict[str, ByteBpe] = {}


def loaded(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once in each worker process."""
    if path not in _LOADED:
        _LOADED[path] = ByteBpe(path)
    return _LOADED[path]


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Replace ``text`` by ``ids``, its token ids (array of int), and keep the other columns.

    A null or empty text gives an empty array. ``vocabulary`` is a file that
    every worker can read. An existing column named like ``ids`` is replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", ids)]
    source = docs.select(*rest, "text")
    schema = source.select(*rest).schema.add(ids, ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(vocabulary)
        for rows, texts in text_slices(batches):
            found = bpe.encode(texts)
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            flat = pa.array(np.frombuffer(b"".join(found), "<i4"))
            columns = [rows.column(c) for c in rest] + [pa.ListArray.from_arrays(pa.array(offsets), flat)]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, ids])

    return source.mapInArrow(run, schema)


def round_trips(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text; return a digest of both results per document.

    Null texts count as empty. Returns ``doc_id``, ``n_tokens``, ``ids_sha256``
    (over the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (over the decoded text in UTF-8). Repeated rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(vocabulary)
        for rows, texts in text_slices(batches):
            ids = bpe.encode(texts)
            decoded = bpe.decode(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded]),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def bpe_round_trip_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    return round_trips(read(spark, folder, "documents"), vocabulary_path())
