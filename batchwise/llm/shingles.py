"""Word shingles of texts as 64-bit hashes, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_RNG = np.random.default_rng(20260302)
#: A random odd multiplier and a random value for each byte make word hashes.
_BYTE = _RNG.integers(1, 2**63, 256, np.uint64)
_STEP = np.uint64(int(_RNG.integers(1, 2**63)) | 1)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word; A-Z count as a-z."""
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    sizes = ends - starts
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    powers = np.ones(int(sizes.max()), np.uint64)
    powers[1:] = _STEP
    np.multiply.accumulate(powers, out=powers)
    values = _BYTE[_LOWER[data[inside]]] * powers[place]
    return mixed(np.add.reduceat(values, np.cumsum(sizes) - sizes) + sizes.astype(np.uint64)), starts


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    Words are runs of characters other than space, tab and line ends. A text
    with fewer words has one shingle, the whole sequence; one without words has none.
    """
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    hashes, starts = _word_hashes(np.frombuffer(b"\n".join([*encoded, b""]), np.uint8))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(e) + 1 for e in encoded)]))
    for a, b in zip(bounds, bounds[1:]):
        own = hashes[a:b]
        n = min(words, len(own))
        if not n:
            yield own
            continue
        runs = np.full(len(own) - n + 1, n, np.uint64)
        for k in range(n):
            runs = runs * _STEP + own[k : len(own) - n + 1 + k]
        yield np.unique(mixed(runs))
