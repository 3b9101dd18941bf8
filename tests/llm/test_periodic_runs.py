import numpy as np
import pytest

from batchwise.llm import periodic_runs as pr
from tests.llm.helpers import ODD_TEXTS, documents


def _expected(words):
    """All maximal runs by trying every period: (start, period, length)."""
    runs = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(6, 4 * p):
                runs.setdefault((start, i + p), p)
            i += 1
    return sorted((s, p, e - s) for (s, e), p in runs.items())


def _texts(rng, n):
    """Made-up texts over few words, with repeated stretches of many lengths."""
    for _ in range(n):
        words = []
        while len(words) < 700:
            part = [f"w{i}" for i in rng.integers(0, 6, rng.integers(1, 60))]
            words += part * int(rng.choice([1, 1, 2, 4, 5, 9]))
        yield " ".join(words)


@pytest.mark.parametrize("tile", [64, 1 << 16])
def test_runs_equal_those_found_by_trying_every_period(spark, tile):
    """Short tiles cut runs, which are then stitched."""
    texts = [*_texts(np.random.default_rng(3), 12), "ha " * 500, "a b a b a b", "a b a b a b a b", *ODD_TEXTS]
    docs = documents(spark, texts)
    found = {r.doc_id: r.runs for r in pr.periodic_runs(docs, tile=tile).collect()}
    for i, text in enumerate(texts):
        if text is None or len(text) < 100_000:
            assert [tuple(r) for r in found.get(i, [])] == _expected((text or "").split()), i


def test_collapsed_texts_keep_the_first_period_of_each_run(spark):
    texts = ["so a b c a b c\ta b c a b c end", "no run  here", None, "", "x " * 6]
    docs = documents(spark, texts).drop("lang").withColumnRenamed("source", "runs")
    docs = docs.unionByName(docs.limit(1)).unionByName(docs.limit(1).selectExpr("null as doc_id", "text", "runs", "n_chars"))
    rows = pr.collapse_runs(docs, pr.periodic_runs(docs)).collect()
    found = sorted(((-1 if r.doc_id is None else r.doc_id), r.text, len(r.runs)) for r in rows)
    first = "so a b c end"
    assert found == [(-1, first, 1), (0, first, 1), (0, first, 1), (1, "no run here", 0), (2, "", 0), (3, "", 0), (4, "x", 1)]


def test_report_names_the_run_with_most_periods(spark):
    docs = documents(spark, ["a b a b a b a b " + "c " * 7 + "d " * 7, "plain"])
    first, second = sorted(pr.run_report(pr.collapse_runs(docs, pr.periodic_runs(docs))).collect())
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 8, 7, 1, 7000)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)


def test_no_documents(spark):
    none = documents(spark, ["x"]).limit(0)
    assert pr.collapse_runs(none, pr.periodic_runs(none)).count() == 0
