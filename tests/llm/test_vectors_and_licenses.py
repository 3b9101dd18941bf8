import numpy as np
import pytest

from batchwise.llm import near_vectors, top_matches
from batchwise.llm.components import connected_components
from batchwise.llm.licenses import NOTICES, page_licenses, search_terms, telling_terms, weights

VECTORS = "vec_id bigint, embedding array<float>"
ODD = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]


def _vectors(n=1500, seed=1):
    """Random vectors, among them one large group and many pairs of near copies."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 16))
    x[: n // 3] = x[0] + rng.normal(0, 0.03, (n // 3, 16))
    x[n // 2 : n // 2 + 100] = 3 * x[n // 2 + 100 : n // 2 + 200]
    return x.astype(np.float32)


def test_near_vectors_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "PART", 128)  # so that large groups are cut
    x = _vectors()
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000 + i, v) for i, v in enumerate(ODD)]
    found = {r.vec_id: r for r in near_vectors.near_vector_groups(spark.createDataFrame(rows, VECTORS)).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    ours = np.array([found[i].n_links for i in range(len(x))])
    assert (ours <= links).all() and ours.sum() >= 0.9 * links.sum()
    assert {found[i].component_id for i in range(len(x) // 3)} == {0}
    assert all(found[i].n_links == 0 and found[i].kept for i in range(5000, 5000 + len(ODD)))


def test_no_vectors_at_all(spark):
    none = spark.createDataFrame([], VECTORS)
    assert near_vectors.near_vector_groups(none).count() == 0


def test_top_matches_equal_brute_force_with_ties(spark):
    x = np.floor(_vectors(700, 2) * 4)
    x[50:60] = x[40]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id bigint, vector array<double>")
    found = top_matches.best_matches(df.where("id % 20 = 0"), df, k=5).collect()
    for q in range(0, 700, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(700), -scores))[:5]
        assert [(r.id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == [(i, scores[i]) for i in best]
    few = top_matches.best_matches(df.where("id = 0"), df.where("id < 3"), k=5)
    assert few.count() == 2
    assert top_matches.best_matches(df.limit(0), df, k=5).count() == 0


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(200, i) for i in range(100, 150)] + [(7, 7), (3, 4), (4, 3)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in [*range(100, 150), 200]}, 3: 3, 4: 3}


def test_lines_without_telling_terms_stay_below_the_least_cosine():
    rows, _, _ = weights({"A": ["Released under the A License"], "B": ["Released under the B License, version 2"]})
    terms = telling_terms(rows, 0.7)
    for notice in (0, 1):
        assert sum(v * v for _, i, w, v in rows if i == notice and w not in terms) < 0.7**2


def test_every_passage_near_a_notice_holds_a_search_term():
    rows, _, _ = weights(NOTICES)
    telling = telling_terms(rows, 0.7)
    found = search_terms(rows, telling, {"license": 50, "under": 90, "mit": 70})
    assert "mit" not in found and not any(word[0].isdigit() for word in found)
    notices = {}
    for _, i, word, value in rows:
        notices.setdefault(i, {})[word] = value
    for own in notices.values():
        left = [w for w in own if w not in found]
        assert 2 * len(left) <= len(own) or sum(own[w] ** 2 for w in left) < 0.7**2


def test_pages_state_or_inherit_licences(spark):
    pages = [
        (1, "https://h.example.com/a/", "<p>Released under the MIT License.</p>"),
        (2, "http://h.example.com/a/b/c.html?x=1", "<p>plain text</p>"),
        (3, "https://h.example.com/a/b/LICENSE", "<div>Licensed under CC BY-NC 4.0.</div>"),
        (4, "https://h.example.com/z/q", "<p>Licensed under the Apache License, Version 2.0.</p>"),
        (5, "https://h.example.com/z/r", None),
        (6, None, "<script>Released under the MIT License</script>"),
        (7, "https://h.example.com/a/d", ""),
        (7, "https://h.example.com/a/d", ""),
    ]
    rows = page_licenses(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    found = [(r.page_id, r.license, r.stated_in) for r in sorted(rows, key=lambda r: r.page_id)]
    assert found == [
        (1, "MIT", "h.example.com/a/"),
        (2, "CC-BY-NC-4.0", "h.example.com/a/b"),
        (3, "CC-BY-NC-4.0", "h.example.com/a/b/LICENSE"),
        (4, "Apache-2.0", "h.example.com/z/q"),
        (5, None, None),
        (6, None, None),
        (7, "MIT", "h.example.com/a"),
        (7, "MIT", "h.example.com/a"),
    ]


def test_licence_texts_and_variants_are_told_apart(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy<br>of this software and associated
        documentation files (the &quot;Software&quot;), to deal<br>in the Software without restriction, including without limitation
        the rights<br>to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""
    apache = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    third = """Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""
    gpl = """it under the terms of the GNU {}General Public License as published by the Free Software Foundation,
        either version {} of the License, or (at your option) any later version."""
    texts = {
        mit: "MIT",
        apache: "Apache-2.0",
        bsd: "BSD-2-Clause",
        f"{bsd} <p>{third}": "BSD-3-Clause",
        gpl.format("", 2): "GPL-2.0",
        gpl.format("Lesser ", 3): "LGPL-3.0",
        "(c) 2024 Example Inc. Content licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "This text is available under the Creative Commons Attribution-ShareAlike 3.0 licence": "CC-BY-SA-3.0",
        "Licensed under CC BY 9.0": None,
        "mit " * 20: None,
        "You need permission to copy the software of this public library, free of charge": None,
    }
    pages = [(i, f"https://h{i}.example.com/x", f"<p>{t}</p><p>Other words</p>") for i, t in enumerate(texts)]
    rows = page_licenses(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert [r.license for r in sorted(rows, key=lambda r: r.page_id)] == list(texts.values())


@pytest.mark.parametrize("size", [1, 63, 64, 500])
def test_cover_tree_holds_every_point_within_its_radius(size):
    x = _vectors(600, 3)[:size].astype(float)
    todo, leaves = [top_matches.cover_tree(x)], []
    while todo:
        node = todo.pop()
        assert np.sqrt(((x[node.rows] - node.centre) ** 2).sum(1)).max() <= node.radius + 1e-9
        todo += node.children
        leaves += [] if node.children else node.rows.tolist()
    assert sorted(leaves) == list(range(size))
