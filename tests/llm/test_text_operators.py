import hashlib
import os
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchwise.llm import bpe, mixing, near_copies, pii, pii_patterns, pii_tagger, quality, sharding, token_counts
from tests.llm.helpers import LONG, ODD_TEXTS, documents


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.vocabulary_path()


@pytest.fixture(scope="module")
def prose(small):
    return pq.read_table(f"{small}/documents.parquet", columns=["text"]).column("text").to_pylist()


@pytest.fixture(scope="module")
def tagger(prose):
    return pii_tagger.fit(*pii.labelled_examples([t[:2000] for t in prose[::2]]))


# -- byte-level BPE ------------------------------------------------------------


def test_ids_and_decoded_text_equal_the_tokenizers_library(vocabulary):
    ours, theirs = bpe.loaded(vocabulary), Tokenizer.from_file(vocabulary)
    rng = random.Random(1)
    texts = ["".join(rng.choice("aab  \n\t's'lre'll've1 2é漢　 !?😀") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["a" * 5000, "x<|endoftext|><|endoftext|> y", *(t or "" for t in ODD_TEXTS)]
    texts += [f"a{chr(c)}b {chr(c)} 1{chr(c)}\n" for c in range(0, 0x30000, 7) if not 0xD800 <= c < 0xE000]
    ids = ours.encode(texts)
    want = [e.ids for e in theirs.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == want
    assert ours.decode(ids) == [theirs.decode(x, skip_special_tokens=False) for x in want]


def test_round_trips_cover_null_and_long_texts(spark, vocabulary):
    rows = {r.doc_id: r for r in bpe.round_trips(documents(spark), vocabulary).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert rows[0].n_tokens == 0


def test_encoding_keeps_other_columns_and_replaces_its_own(spark, vocabulary):
    out = bpe.encode_texts(documents(spark).withColumn("ids", F.lit("old")), vocabulary)
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "ids"]
    assert out.where("doc_id = 0").first().ids == []


# -- personal data -------------------------------------------------------------

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    ok = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 16 <= len(digits(s)) <= 19 and pii_patterns.luhn(digits(s)),
        "phone": lambda s: 8 <= len(digits(s)) <= 15,
    }
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if ok[k](m.group())]


def test_pattern_spans_equal_plain_regular_expressions():
    rng = random.Random(2)
    texts = ["".join(rng.choice("a1.2@5-+ (é0") for _ in range(rng.randint(0, 60))) for _ in range(20_000)]
    # Made-up numbers for the test.
    texts += ["4111 1111 1111 1111 a@b.c@d.e 1.2.3.4.5.6.7.8 +1 (555) 010-0199", "1" * 50_000]
    assert [pii_patterns.pattern_spans(t) for t in texts[:-1]] == [_plain_spans(t) for t in texts[:-1]]
    assert pii_patterns.pattern_spans(texts[-1]) == []


def test_best_tags_equal_trying_all_sequences():
    import itertools

    rng = np.random.default_rng(1)
    for _ in range(30):
        model = pii_tagger._new(rng)
        model.moves[:] = rng.normal(0, 1, (5, 5))
        reader = pii_tagger.Reader(model)
        scores = rng.normal(0, 1.5, (4, 5, 3)).astype("f4")
        tags, m = reader._best(scores), reader._moves
        for j in range(3):
            value = lambda p: sum(scores[t, p[t], j] for t in range(4)) + sum(m[a, b] for a, b in zip(p, p[1:]))
            assert value(tuple(tags[:, j])) == pytest.approx(max(map(value, itertools.product(range(5), repeat=4))), abs=1e-3)


def test_tagger_finds_held_out_spans(tagger, prose):
    x, y = pii.labelled_examples(prose[1::2], seed=7)
    reader = pii_tagger.Reader(tagger)
    # Character classes stand for characters here; the windows take them as they are.
    pad = np.zeros((500, pii_tagger.WINDOW), np.uint8)
    pad[:, : x.shape[1]] = x[:500]
    found = reader._best(reader._scores(np.ascontiguousarray(pad.T))).T[:, : x.shape[1]]
    assert (found == y[:500])[y[:500] > 0].mean() > 0.85
    assert (found == y[:500])[y[:500] == 0].mean() > 0.97


def test_tagger_finds_spelled_out_addresses_anywhere_in_a_text(tagger, prose):
    """Made-up addresses and phone numbers that no pattern knows, many of them across windows."""
    rng = random.Random(8)
    words = sorted({w for t in prose[1::2] for w in re.findall(r"\b[a-z]{3,9}\b", t)})
    texts, expected = [], []
    for i in range(400):
        name, host = rng.choice(words), rng.choice(words)
        new = f"{name} at {host} dot {rng.choice(words)} dot org" if i % 2 else f"({rng.randint(200, 999)}) 555-0{rng.randint(100, 199)}"
        # Windows overlap around every STEP-th character.
        before = " ".join(rng.choices(words, k=200))[: pii_tagger.STEP * rng.randint(1, 3) + rng.randint(-25, 25)]
        before = before.rsplit(" ", 1)[0] + " "
        texts.append(f"{before}{new} {' '.join(rng.choices(words, k=60))}")
        expected.append((len(before), len(before) + len(new)))
    spans = [{s[1:] for s in found} for _, found in pii.all_spans(texts, pii_tagger.Reader(tagger))]
    for kind in (0, 1):
        assert sum(e in s for e, s in zip(expected[kind::2], spans[kind::2])) >= 180


def test_tags_are_the_best_sequence_for_each_whole_text(tagger, prose):
    reader = pii_tagger.Reader(tagger)
    m = reader._moves
    texts = [t[:900] for t in prose[:25]] + ["", "x", "call (201) 555-0123 or ann at web dot org " * 9]
    scores, at = reader._score_texts(texts, 2048), 0
    for text, tags in zip(texts, reader.tags(texts)):
        own, at = scores[:, at : at + len(text)], at + len(text)
        value = lambda path: sum(own[t, i] for i, t in enumerate(path)) + sum(m[a, b] for a, b in zip([0, *path], [*path, 0]))
        best = m[0].copy()
        for i in range(len(text)):
            best = ((best + own[:, i])[:, None] + m).max(0)
        assert not text or value(tags) == pytest.approx(best[0], rel=1e-4, abs=1e-2)


def test_spans_and_masks_of_odd_texts(spark, tagger):
    # A made-up address for the test, far into a long text and across windows.
    texts = [*ODD_TEXTS, LONG[:100_000] + " mail ann.lee@example.org now"]
    docs = documents(spark, texts).withColumn("spans", F.lit("old"))
    rows = {r.doc_id: r for r in pii.find(docs, tagger).collect()}
    assert len(rows) == len(texts) and rows[0].base == rows[1].base == []
    assert [s.kind for s in rows[10].base] == ["email"] and rows[10].base[0] in rows[10].spans
    masked = pii.mask(docs, tagger)
    assert masked.columns == docs.columns
    last = masked.where("doc_id = 10").first()
    assert last.text.endswith(" mail <email> now") and last.n_chars == len(last.text)
    assert masked.where("doc_id = 0").first().text is None


# -- quality -------------------------------------------------------------------


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    good = lambda: " ".join(rng.choice("the river ran past old stone houses while people talked softly".split()) for _ in range(60))
    bad = lambda: " ".join(rng.choice("BUY!! NOW$$ CHEAP&& WIN%% CLICK## FREE**".split()) for _ in range(60))
    texts = [good() if i % 2 else bad() for i in range(400)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.fit(docs, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(300, 400)]) > 0.95
    assert scores[400] == scores[401] and 0 <= scores[400] <= 1
    kept = quality.keep_good(docs.withColumn("row", F.lit(1)).withColumn("x", F.lit(2)), model)
    assert kept.columns == [*docs.columns, "row", "x"]
    for few in (labels.where("quality = 1"), labels.limit(0)):
        undecided = quality.fit(docs, few)
        assert {r.score for r in quality.score(docs.limit(5), undecided).collect()} == {0.5}
        assert quality.keep_good(docs, undecided).count() == docs.count()
    assert quality.score(docs.limit(0), quality.fit(docs.limit(0), labels)).count() == 0


def test_scores_keep_the_class_shares_when_labels_are_sampled(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_DOCUMENTS", 50)
    rng = random.Random(5)
    docs = documents(spark, [" ".join(rng.choice("river stone house people talk soft".split()) for _ in range(60)) for _ in range(1200)])
    # The texts tell nothing about the labels, so the mean score is the share of good labels.
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    scores = quality.score(docs, quality.fit(docs, labels))
    assert abs(scores.agg(F.avg("score")).first()[0] - 0.9) < 0.06


# -- near copies ---------------------------------------------------------------


def _groups_by_brute_force(texts, words, up, down):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) * down >= up * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("words, up, down, common", [(3, 9, 10, near_copies.COMMON), (5, 4, 5, near_copies.COMMON), (5, 4, 5, 20), (3, 1, 2, near_copies.COMMON)])
def test_near_copies_equal_brute_force(spark, monkeypatch, words, up, down, common):
    monkeypatch.setattr(near_copies, "COMMON", common)
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for size in (1, 2, 60):
        for n in (4, 30, 120):
            base = [f"w{rng.randrange(5000)}" for _ in range(n)]
            for _ in range(size):
                copy = list(base)
                for _ in range(rng.randrange(4)):
                    copy[rng.randrange(n)] = f"x{rng.randrange(10**6)}"
                texts.append(" ".join(copy))
    found = near_copies.near_copy_groups(documents(spark, texts).repartition(4), words, up / down).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == dict(enumerate(_groups_by_brute_force(texts, words, up, down)))


def test_texts_that_only_quote_one_passage_do_not_meet(spark):
    rng = random.Random(6)
    passage = [f"q{i}" for i in range(60)]
    texts = [" ".join([*(f"w{rng.randrange(10**6)}" for _ in range(400)), *passage]) for _ in range(30)]
    docs = documents(spark, [*texts, texts[0] + " more"])
    # In a large corpus the passage is too rare to stand out.
    sets = near_copies.prefixes(docs, 3, Fraction(9, 10), np.zeros(near_copies.COUNTERS, np.int64))
    assert {r.id for r in near_copies._shared_postings(sets).collect()} == {0, 30}


def test_sketches_rule_out_unlike_pairs_and_keep_all_similar_ones(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    # Text 1 differs from text 0 in its last words, text 2 in every sixth word; text 3 is longer.
    texts = [base, [*base[:-15], *"abcdefghijklmno"], [w if i % 6 else f"x{i}" for i, w in enumerate(base)], [*base, *base[:30]]]
    docs, similarity = documents(spark, [" ".join(t) for t in texts]), Fraction(9, 10)
    sets = near_copies.prefixes(docs, 3, similarity, near_copies.frequent_shingles(docs, 3))
    pairs = spark.createDataFrame([(0, 1), (0, 2), (0, 3), (1, 2)], "a bigint, b bigint")
    assert {(r.a, r.b) for r in near_copies._likely(pairs, sets, similarity).collect()} == {(0, 1), (0, 3)}


def test_dropping_near_copies_keeps_rows_without_an_id_and_repeated_ones_once(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = documents(spark, [text, text + " more", "another text", None])
    odd = docs.where("doc_id < 2").selectExpr("null as doc_id", "text", "lang", "source", "n_chars")
    kept = near_copies.drop_near_copies(docs.union(docs).union(odd))
    assert sorted((-1 if r.doc_id is None else r.doc_id) for r in kept.collect()) == [-1, -1, 0, 2, 3]


def test_empty_tables_give_empty_results(spark, tagger, vocabulary):
    none = documents(spark).limit(0)
    assert near_copies.near_copy_groups(none).count() == 0
    assert sharding.assign_shards(none, 4).count() == 0
    assert mixing.mix(none, mixing.repetition_rates(none)).count() == 0
    assert pii.find(none, tagger).count() == 0
    assert bpe.round_trips(none, vocabulary).count() == 0


# -- sharding ------------------------------------------------------------------


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 5000])
def test_permutation_reaches_every_number_once(n):
    found = sharding.permuted(np.arange(n), n, seed=5)
    assert sorted(found) == list(range(n))
    assert n < 97 or (found != np.arange(n)).mean() > 0.9


def test_shards_are_even_gapless_and_independent_of_partitions(spark):
    docs = documents(spark, [*ODD_TEXTS, *(f"text {i % 50}" for i in range(990))])
    docs = docs.union(docs.limit(3)).withColumn("number_", F.lit(1)).withColumn("g_", F.lit(1))
    rows = sharding.assign_shards(docs, 24).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 1003 and {len(s) for s in slots.values()} <= {41, 42}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.assign_shards(docs.repartition(7), 24).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


# -- mixing --------------------------------------------------------------------


def test_poisson_steps_have_the_mean_asked_for():
    for mean in (0.01, 0.7, 3.0, 900.0, 1e6):
        least, steps = mixing.poisson_steps(mean)
        assert least + (1 - steps).sum() == pytest.approx(mean, rel=1e-6)
        assert len(steps) < 100 + 25 * mean**0.5


def test_a_tiny_source_can_be_repeated_very_often(spark):
    docs = documents(spark, ["x"] * 2 + ["y" * 10_000], sources=("tiny", "tiny", "big"))
    out = mixing.mix(docs, mixing.repetition_rates(docs, {"tiny": 1, "big": 1}))
    counts = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert counts[0] == pytest.approx(2500, rel=0.1) and counts[1] == pytest.approx(2500, rel=0.1)


def test_sources_reach_their_target_shares(spark):
    docs = documents(spark, ["x" * 10] * 9000, sources=("big", "big", "big", "big", "small", None)).withColumn("copy", F.lit("old"))
    rates = mixing.repetition_rates(docs, {"big": 1, "small": 1, None: 2})
    out = mixing.mix(docs, rates)
    assert out.columns == docs.columns and dict(out.dtypes)["copy"] == "int"
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(2250, rel=0.1) and counts["small"] == pytest.approx(2250, rel=0.1)
    assert counts[None] == pytest.approx(4500, rel=0.1)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(5), rates).collect()), key=str)


# -- token totals --------------------------------------------------------------


def test_totals_follow_inserts_revisions_deletes_and_repeated_commits(spark, scratch):
    schema = "source string, lang string, tokenizer string, n_tokens bigint, old_tokens bigint"
    rollup = token_counts.TokenRollup(spark, f"{scratch}/totals")
    first = spark.createDataFrame([("a", "en", "v1", 5, None), ("a", "en", "v1", 7, None), (None, "en", "v1", 1, None)], schema)
    rollup.commit(1, first)
    rollup.commit(2, spark.createDataFrame([("a", "en", "v1", 9, 5), (None, "en", "v1", None, 1)], schema))
    rollup.commit(1, first)
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v1", 2, 16)]
    # A try that failed before its commit was logged doesn't count.
    first.selectExpr("source", "lang", "tokenizer", "1L as documents", "5L as tokens").write.parquet(
        f"{scratch}/totals/sums/batch=1/try=failed"
    )
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v1", 2, 16)]


def test_token_totals_equal_counts_of_distinct_texts(spark, vocabulary, scratch):
    docs = documents(spark, [*ODD_TEXTS, "Two words"])
    docs.write.parquet(f"{scratch}/documents.parquet")
    theirs, want = Tokenizer.from_file(vocabulary), {}
    for r in docs.orderBy("doc_id").collect():
        if r.text is None or r.text not in {t for texts in want.values() for t in texts}:
            want.setdefault(r.source, []).append(r.text)
    found = {r.source: (r.documents, r.tokens) for r in token_counts.token_totals_query(spark, scratch).collect()}
    count = lambda t: len(theirs.encode(t or "", add_special_tokens=False).ids)
    assert found == {s: (len(texts), sum(map(count, texts))) for s, texts in want.items()}


def test_token_counts_equal_the_tokenizers_library(spark, vocabulary):
    theirs = Tokenizer.from_file(vocabulary)
    rows = token_counts.count_tokens(documents(spark), vocabulary, "v1")
    want = {i: len(theirs.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD_TEXTS)}
    assert {r.doc_id: r.n_tokens for r in rows.collect()} == want
    assert [r.doc_id for r in token_counts.repeated_texts(rows).collect()] == [6]
    assert os.path.basename(vocabulary) == bpe.VOCABULARY
