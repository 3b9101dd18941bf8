"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Texts are read as classes of characters. Tag 0 means no personal data, tag i
the i-th kind of ``KINDS``. A span of one kind never touches one of another.
Arrays hold features in rows and sequences in columns, so that every step of
the network works on long rows.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from batchwise.llm.pii_patterns import KINDS

HIDDEN, EMBEDDED, TAGS = 8, 4, len(KINDS) + 1
#: Windows of this many characters start every ``STEP`` characters. Characters
#: that two windows share get the mean of their scores.
WINDOW, STEP = 256, 224
_BLOCKED = -1e4


def _classes() -> np.ndarray:
    """Class of each code point below 128, and at the end that of all others.

    0 stands for the space around a text, 1 to 4 for lower-case letters,
    capitals, digits and letters beyond ASCII; every other character below 128
    has a class of its own. So have the letters of "at" and "dot", with which
    addresses are spelled out.
    """
    table = np.zeros(129, np.uint8)
    others = iter(range(5, 200))
    for code in range(128):
        c = chr(code)
        table[code] = next(others) if c in "atdo" else 1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else next(others)
    table[128] = 4
    return table


CLASSES = _classes()
N_CLASSES = int(CLASSES.max()) + 1


def classes_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return CLASSES[np.minimum(codes, 128)]


@dataclass
class Tagger:
    """The network's weights.

    ``cells`` holds one matrix per direction; its columns meet the hidden
    state, the embedded character and a constant 1, its rows are the input,
    forget and output gates and the new content.
    """

    embedding: np.ndarray  # EMBEDDED x N_CLASSES
    cells: np.ndarray  # 2 x 4 HIDDEN x (HIDDEN + EMBEDDED + 1)
    output: np.ndarray  # TAGS x (2 HIDDEN + 1)
    moves: np.ndarray  # TAGS x TAGS, from row to column


def _new(rng: np.random.Generator) -> Tagger:
    width = HIDDEN + EMBEDDED + 1
    cells = rng.normal(0, 0.3, (2, 4 * HIDDEN, width))
    cells[:, HIDDEN : 2 * HIDDEN, -1] = 1.0  # remember at first
    return Tagger(
        rng.normal(0, 0.7, (EMBEDDED, N_CLASSES)), cells, rng.normal(0, 0.3, (TAGS, 2 * HIDDEN + 1)), np.zeros((TAGS, TAGS))
    )


def _allowed() -> np.ndarray:
    """0 where one tag may follow another, else a large negative number."""
    ok = np.eye(TAGS, dtype=bool)
    ok[0, :] = ok[:, 0] = True
    return np.where(ok, 0.0, _BLOCKED)


# -- training ----------------------------------------------------------------


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(w: np.ndarray, e: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction over ``e`` (steps x EMBEDDED x sequences)."""
    steps, _, n = e.shape
    h, c = np.zeros((HIDDEN, n)), np.zeros((HIDDEN, n))
    ones, out, kept = np.ones((1, n)), np.empty((steps, HIDDEN, n)), []
    for t in range(steps):
        z = np.concatenate([h, e[t], ones])
        a = w @ z
        gates, new = _sigmoid(a[: 3 * HIDDEN]), np.tanh(a[3 * HIDDEN :])
        i, f, o = gates[:HIDDEN], gates[HIDDEN : 2 * HIDDEN], gates[2 * HIDDEN :]
        before, c = c, f * c + i * new
        s = np.tanh(c)
        h = o * s
        out[t] = h
        kept.append((z, i, f, o, new, before, s))
    return out, kept


def _run_back(w: np.ndarray, kept: list, dout: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients for the weights and the embedded characters."""
    dw, de = np.zeros_like(w), np.empty((len(kept), EMBEDDED, dout.shape[2]))
    dh = dc = np.zeros(dout.shape[1:])
    for t in range(len(kept) - 1, -1, -1):
        z, i, f, o, new, before, s = kept[t]
        dh = dh + dout[t]
        dc = dc + dh * o * (1 - s * s)
        da = np.concatenate(
            [dc * new * i * (1 - i), dc * before * f * (1 - f), dh * s * o * (1 - o), dc * i * (1 - new * new)]
        )
        dw += da @ z.T
        dz = w.T @ da
        dh, dc = dz[:HIDDEN], dc * f
        de[t] = dz[HIDDEN:-1]
    return dw, de


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def _crf_gradients(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss and its gradients for ``scores`` (steps x TAGS x n) and ``moves``."""
    steps, _, n = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = _log_sum(ahead[t - 1][:, None] + moves[:, :, None], 0) + scores[t]
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(moves[:, :, None] + (scores[t + 1] + behind[t + 1])[None], 1)
    total = _log_sum(ahead[-1], 0)
    share = np.exp(ahead + behind - total)
    pairs = np.exp(ahead[:-1, :, None] + moves[None, :, :, None] + (scores[1:] + behind[1:])[:, None] - total).sum((0, 3))
    right = np.zeros_like(scores)
    np.put_along_axis(right, tags[:, None], 1.0, 1)
    counted = np.zeros_like(moves)
    np.add.at(counted, (tags[:-1], tags[1:]), 1.0)
    truth = (scores * right).sum() + (moves * counted).sum()
    return (total.sum() - truth) / n, (share - right) / n, (pairs - counted) / n


def fit(examples: np.ndarray, tags: np.ndarray, seed: int = 0, steps: int = 500, batch: int = 64) -> Tagger:
    """Train on equally long sequences of character classes and their tags (n x length)."""
    rng = np.random.default_rng(seed)
    model, allowed = _new(rng), _allowed()
    names = [f.name for f in fields(Tagger)]
    mean, spread = ({k: np.zeros_like(getattr(model, k)) for k in names} for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(examples), batch)
        x, y = examples[pick].T, tags[pick].T.astype(int)
        e = model.embedding[:, x].transpose(1, 0, 2)
        ahead, kept_ahead = _run(model.cells[0], e)
        back, kept_back = _run(model.cells[1], e[::-1])
        hidden = np.concatenate([ahead, back[::-1], np.ones((len(x), 1, batch))], 1)
        _, d_scores, d_moves = _crf_gradients(model.output @ hidden, model.moves + allowed, y)
        d_hidden = model.output.T @ d_scores
        d_ahead, de = _run_back(model.cells[0], kept_ahead, d_hidden[:, :HIDDEN])
        d_back, de_back = _run_back(model.cells[1], kept_back, d_hidden[::-1, HIDDEN : 2 * HIDDEN])
        d_embedding = np.zeros_like(model.embedding)
        np.add.at(d_embedding.T, x, (de + de_back[::-1]).transpose(0, 2, 1))
        slopes = {
            "embedding": d_embedding,
            "cells": np.stack([d_ahead, d_back]),
            "output": np.einsum("tkn,thn->kh", d_scores, hidden),
            "moves": np.where(allowed < 0, 0, d_moves),
        }
        size = np.sqrt(sum((g * g).sum() for g in slopes.values()))
        rate = 0.02 * min(1.0, step / 20) * (1 - 0.95 * step / steps)
        for k, g in slopes.items():
            g = g / max(1.0, size / 5)
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g * g - spread[k])
            ahead_by = mean[k] / (1 - 0.9**step), spread[k] / (1 - 0.99**step)
            getattr(model, k)[...] -= rate * ahead_by[0] / (np.sqrt(ahead_by[1]) + 1e-8)
    return model


# -- tagging -----------------------------------------------------------------


class Reader:
    """Tags texts with a trained model, many windows at a time."""

    def __init__(self, model: Tagger):
        # tanh alone serves all gates: sigmoid(x) = (tanh(x / 2) + 1) / 2. The
        # states hold twice the hidden values, which the weights halve again.
        cells = model.cells.copy()
        cells[:, : 3 * HIDDEN] *= 0.5
        cells[:, :, :HIDDEN] *= 0.5
        self._cells = cells.astype(np.float32)
        self._embedding = model.embedding.astype(np.float32)
        output = model.output.copy()
        output[:, :-1] *= 0.5
        self._output = output.astype(np.float32)
        self._moves = (model.moves + _allowed()).astype(np.float32)

    def _scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores (steps x TAGS x windows) of character classes (steps x windows)."""
        steps, n = x.shape
        scores = np.empty((steps, TAGS, n), np.float32)
        scores[:] = self._output[:, -1:, None].transpose(1, 0, 2)
        e = np.empty((steps, EMBEDDED, n), np.float32)
        for k in range(EMBEDDED):
            e[:, k] = self._embedding[k][x]
        z = np.zeros((HIDDEN + EMBEDDED + 1, n), np.float32)
        gates, s = np.empty((4 * HIDDEN, n), np.float32), np.empty((HIDDEN, n), np.float32)
        i, f, o, new = (gates[k * HIDDEN : (k + 1) * HIDDEN] for k in range(4))
        part, h = np.empty((TAGS, n), np.float32), z[:HIDDEN]
        for d, order in enumerate((range(steps), range(steps - 1, -1, -1))):
            weights = self._cells[d]
            out = np.ascontiguousarray(self._output[:, d * HIDDEN : (d + 1) * HIDDEN])
            c = np.zeros((HIDDEN, n), np.float32)
            z[:HIDDEN], z[-1] = 0, 1
            for t in order:
                z[HIDDEN:-1] = e[t]
                np.matmul(weights, z, out=gates)
                np.tanh(gates, out=gates)
                gates[: 3 * HIDDEN] += 1
                c *= f
                i *= new
                c += i
                c *= 0.5
                c += 1e-15  # numbers too small for full precision would slow all steps
                np.tanh(c, out=s)
                np.multiply(o, s, out=h)
                np.matmul(out, h, out=part)
                scores[t] += part
        return scores

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """The best sequence of tags of each window (Viterbi), steps x windows."""
        steps, _, n = scores.shape
        tags = np.zeros((steps, n), np.uint8)
        m = self._moves
        # A span pays if its gains over "no personal data" exceed the cost of
        # entering and leaving it. Where no run of characters can pay, no tag is
        # set and the search is spared.
        stay, none = np.diag(m)[1:], m[0, 0]
        gains = (scores[:, 1:] + (stay - none)[:, None]).max(1) - scores[:, 0]
        ends = np.maximum(m[0, 1:], none) - stay + np.maximum(m[1:, 0] - none, 0)
        run, most = np.zeros(n, np.float32), np.full(n, _BLOCKED, np.float32)
        for gain in gains:
            np.maximum(run, 0, out=run)
            run += gain
            np.maximum(most, run, out=most)
        open_ = np.flatnonzero(most + ends.max() > 0)
        if not len(open_):
            return tags
        # A kind follows only itself or tag 0, so two arrays hold all ways back:
        # whether a kind came from tag 0, and the kind from which tag 0 came.
        scores, n = np.ascontiguousarray(scores[:, :, open_]), len(open_)
        opened = np.empty((steps, TAGS - 1, n), bool)
        closed = np.zeros((steps, n), np.uint8)
        free, kinds = scores[0, 0].copy(), scores[0, 1:].copy()
        enter, stay, leave = m[0, 1:, None], np.diag(m)[1:, None], m[1:, 0, None]
        for t in range(1, steps):
            left = kinds + leave
            top = free + none
            kinds += stay
            begun = free + enter
            np.greater(begun, kinds, out=opened[t])
            np.maximum(begun, kinds, out=kinds)
            kinds += scores[t, 1:]
            for k in range(TAGS - 1):
                better = left[k] > top
                np.copyto(closed[t], k + 1, where=better)
                np.maximum(top, left[k], out=top)
            free = top + scores[t, 0]
        now, columns = np.concatenate([free[None], kinds]).argmax(0), np.arange(n)
        for t in range(steps - 1, -1, -1):
            tags[t, open_] = now
            now = np.where(now == 0, closed[t], np.where(opened[t, now - 1, columns], 0, now))
        return tags

    def _score_texts(self, texts: list[str], windows: int) -> np.ndarray:
        """Tag scores (TAGS x characters) of all texts end to end, merged from overlapping windows."""
        lengths = [len(t) for t in texts]
        counts = [max(1, -(-(n - (WINDOW - STEP)) // STEP)) if n else 0 for n in lengths]
        x = np.zeros((sum(counts), WINDOW), np.uint8)
        row = 0
        for text, n, k in zip(texts, lengths, counts):
            if k:
                padded = np.zeros((k - 1) * STEP + WINDOW, np.uint8)
                padded[:n] = classes_of(text)
                x[row : row + k] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]
                row += k
        found = np.empty((TAGS, len(x), WINDOW), np.float32)
        for rows in np.array_split(np.arange(len(x)), max(1, -(-len(x) // windows))):
            if len(rows):
                found[:, rows] = self._scores(np.ascontiguousarray(x[rows].T)).transpose(1, 2, 0)
        merged, at, row, shared = np.empty((TAGS, sum(lengths)), np.float32), 0, 0, WINDOW - STEP
        for n, k in zip(lengths, counts):
            part = found[:, row : row + k]
            part[:, 1:, :shared] = 0.5 * (part[:, 1:, :shared] + part[:, :-1, STEP:])
            whole = np.concatenate([part[:, :, :STEP].reshape(TAGS, -1), part[:, -1:, STEP:].reshape(TAGS, -1)], 1)
            merged[:, at : at + n] = whole[:, :n]
            at, row = at + n, row + k
        return merged

    def tags(self, texts: list[str], windows: int = 2048) -> list[np.ndarray]:
        """The tag of every character of each text: the best sequence for the whole text.

        Where the best gains that a span could make add up to nothing, the best
        sequence has no span across. Texts are cut there, and only stretches in
        which a span can pay are searched, so spans never end at a window's edge.
        Texts begin and end outside a span.
        """
        bounds = np.cumsum([0, *map(len, texts)])
        scores, tags = self._score_texts(texts, windows), np.zeros(bounds[-1], np.uint8)
        m = self._moves
        stay, none = np.diag(m)[1:], m[0, 0]
        edges = (m[0, 1:] + m[1:, 0] - stay - none).max()  # what entering and leaving a span adds, at best
        gains = (scores[1:] + (stay - none)[:, None]).max(0) - scores[0]
        stretches = []
        for a, b in zip(bounds, bounds[1:]):
            total = np.concatenate([[0.0], np.cumsum(gains[a:b], dtype=float)])
            lowest = np.minimum.accumulate(total)
            # A stretch begins at each new low of the sum and ends at the next one.
            starts = np.flatnonzero(total[:-1] <= lowest[:-1])
            if len(starts):
                most = np.maximum.reduceat(total[1:], starts) - total[starts]
                ends = np.append(starts[1:], b - a)
                pays = most + edges > 0
                stretches += zip((starts[pays] + a).tolist(), (ends[pays] + a).tolist())
        stretches.sort(key=lambda s: s[1] - s[0])
        for i in range(0, len(stretches), 256):
            some = stretches[i : i + 256]
            # Around each are characters that can only be outside a span.
            block = np.full((some[-1][1] - some[-1][0] + 2, TAGS, len(some)), _BLOCKED, np.float32)
            block[:, 0] = 0
            for j, (a, b) in enumerate(some):
                block[1 : b - a + 1, :, j] = scores[:, a:b].T
            best = self._best(block)
            for j, (a, b) in enumerate(some):
                tags[a:b] = best[1 : b - a + 1, j]
        return [tags[a:b] for a, b in zip(bounds, bounds[1:])]
