import math
import re
from collections import Counter

import numpy as np

from batchwise.llm import neighbour_graph, ranked_search
from tests.llm.helpers import ODD_TEXTS, documents

VECTORS = "vec_id bigint, embedding array<float>"
ODD_VECTORS = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]


def _terms(text):
    found = re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found)


def _best_documents(items, texts, k):
    """The search as plain loops over documents and terms."""
    docs = {i: c for i, t in enumerate(texts) if (c := _terms(t))}
    n, total = len(docs), sum(sum(c.values()) for c in docs.values())
    holding = Counter(t for c in docs.values() for t in c)
    for item, text in items:
        scores = []
        for i, own in docs.items():
            length = 75 + 25 * sum(own.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
            score = sum(times * weight(t) * (10**9 * own[t] // (1000 * own[t] + 12 * length)) for t, times in _terms(text).items() if t in own)
            scores += [(-score, i)] if score > 0 else []
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


def test_ranked_search_equals_plain_loops_with_ties(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_BLOCK", 3)
    rng = np.random.default_rng(1)
    words = [*"abcdefghijklm", "École", "漢字", "ß"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 40))) for _ in range(300)]
    texts += texts[:40] * 3 + ODD_TEXTS
    items = [(i, " ".join(rng.choice(words, 9))) for i in range(8)] + [(8, None), (9, ""), (10, "absent"), (11, "École-école ÉCOLE")]
    rows = [*items, items[0], (None, "a")]
    found = ranked_search.best_documents(spark.createDataFrame(rows, "item_id bigint, text string"), documents(spark, texts), k=7)
    assert sorted(tuple(r) for r in found.collect()) == sorted(_best_documents(items, texts, 7))


def test_ranked_search_without_rows(spark):
    docs, items = documents(spark), spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert ranked_search.best_documents(items, docs.limit(0)).count() == 0
    assert ranked_search.best_documents(items.limit(0), docs).count() == 0


def test_heavy_terms_are_shared_out_over_tiles_that_stay_exact():
    rng = np.random.default_rng(2)
    weights = rng.integers(0, 3000, (5, 40))
    limit = 2000 * ranked_search.IMPACT_LIMIT
    total = np.zeros(weights.shape)
    for tile in ranked_search.weight_tiles(weights, limit):
        assert tile.weights.sum(1).max() * ranked_search.IMPACT_LIMIT < limit
        total[:, tile.first : tile.first + len(tile)] += tile.weights
    assert (total == weights).all()


def test_graphs_lead_to_the_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "SHARD_ROWS", 1500)  # so that there are several shards
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 16)).astype(np.float32)
    x[:1200] = x[0]  # one very common vector
    x[1200:2000] = x[1] + rng.normal(0, 0.01, (800, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000 + 50 * i, v) for i, v in enumerate(ODD_VECTORS)] + [(None, x[5].tolist()), (50, x[50].tolist())]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = neighbour_graph.nearest_neighbours(neighbour_graph.neighbour_graphs(vectors), vectors.where("vec_id % 50 = 0"), k=10)
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 4000, 50))
    x, hits = x.astype(float), 0
    for q, rows in got.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        assert [r[0] for r in sorted(rows)] == list(range(1, 11))
        assert all(v != q and abs(distance[v] - s) < 1e-9 for _, v, s in rows)
        distance[q] = np.inf
        hits += len({v for _, v, _ in rows} & set(np.lexsort((np.arange(4000), distance))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(got)


def test_graphs_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(3)], VECTORS)
    graphs = neighbour_graph.neighbour_graphs(few)
    found = neighbour_graph.nearest_neighbours(graphs, few.where("vec_id = 0"), k=10).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1, 1.0), (2, 2, 2.0)]
    none = few.limit(0)
    assert neighbour_graph.nearest_neighbours(neighbour_graph.neighbour_graphs(none), few).count() == 0
    assert neighbour_graph.nearest_neighbours(graphs, none).count() == 0
