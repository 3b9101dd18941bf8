"""Licences of web pages, from what they state or from the nearest directory above.

Licence texts, file headers and short notices are looked for anywhere in a page.
Wherever a telling word of one stands, as many words around it as the notice has
are compared with it by the cosine of their TF-IDF weights. Pages that state
nothing take over the licence of the nearest directory above them whose licence
page or index page states one. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.llm.shared import read, staged


def _creative_commons() -> dict[str, list[str]]:
    names = {"BY": "Attribution"}
    names |= {"BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives"}
    names |= {"BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    return {
        f"CC-{short}-{version}": [
            f"Licensed under CC {short} {version}",
            f"Licensed under a Creative Commons {name} {version} International License",
            f"Creative Commons {name} {version}",
        ]
        for short, name in names.items()
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    }


def _gnu(name: str, short: str, version: str) -> list[str]:
    return [
        f"Licensed under the GNU {name}, version {version}",
        f"Licensed under the GNU {short} {version}",
        f"Licensed under the {short} {version}",
        f"GNU {name} Version {version}",
        f"under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
    ]


#: Clauses of licence texts, their titles, file headers and usual notices. Long
#: licences are known by their titles and headers, which their texts contain.
NOTICES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": [
        "Licensed under the Apache License",
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January",
    ],
    "GPL-1.0": _gnu("General Public License", "GPL", "1"),
    "GPL-2.0": _gnu("General Public License", "GPL", "2"),
    "GPL-3.0": _gnu("General Public License", "GPL", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "LGPL", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3"),
    **{
        f"GFDL-{v}": [
            f"GNU Free Documentation License Version {v}",
            f"Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version {v} or any later version",
        ]
        for v in ("1.1", "1.2", "1.3")
    },
    "Artistic-1.0": [
        "The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright Holder maintains some semblance of artistic control over the development of the package"
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "MPL-1.1": ["subject to the Mozilla Public License Version 1.1", "Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
        "Mozilla Public License Version 2.0",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0", "Licensed under CC0 1.0", "CC0 1.0 Universal"],
} | _creative_commons()
#: Cosine from which a passage counts as a notice.
LEAST_COSINE = 0.7

#: Texts in which the frequency of terms is looked up.
SAMPLE_TEXTS = 250

_WORD = r"[a-z0-9]+(?:\.[0-9]+)*"
#: Spellings that mean the same, in lower case, applied in this order.
_SPELLINGS = [
    (r"licence", "license"),
    (r"\bunder\s+the\s+terms\s+of\b", "under"),
    (r"\b(?:released|distributed|available|published|provided|offered)(?=\s+under\b)", "licensed"),
    (r"\bcc[\s-]+by\b", "ccby"),
    (r"\bnon-?commercial\b", "nc"),
    (r"\bno-?deriv(?:ative)?s\b", "nd"),
    (r"\bshare-?alike\b", "sa"),
    (r"(?<![a-z])v(?=[0-9])|(?<=gpl)v(?=[0-9])", " "),
    (r"(?<=[0-9])\.0\b(?!\.[0-9])|\b(?:an?|the)\b", ""),
]
#: Words of which one stands in every text that the spellings above change, "licence" and numbers aside.
_OTHER_SPELLINGS = ["under", "cc", "noncommercial", "commercial", "noderivs", "noderivatives", "derivs", "derivatives", "sharealike", "alike"]
_BETWEEN = "[^a-z0-9]+"
#: Words that make another licence of one with otherwise the same name.
_VARIANTS = ["nc", "nd", "sa", "lesser", "library", "affero"]
#: Pages that speak for their whole directory.
_SPEAKS_FOR_DIRECTORY = r"(?i)^$|^(licen[cs]e|copying|notice|index)([.-].*)?$"


def notice_words(text: str) -> list[str]:
    """The words of a text in uniform spelling; ``page_words`` does the same to columns."""
    text = text.lower()
    for pattern, plain in _SPELLINGS:
        text = re.sub(pattern, plain, text)
    return re.findall(_WORD, text)


def page_words(text: Column) -> Column:
    text = F.lower(text)
    for pattern, plain in _SPELLINGS:
        text = F.regexp_replace(text, pattern, plain)
    return F.regexp_extract_all(text, F.lit(f"({_WORD})"))


def weights(notices: Mapping[str, Sequence[str]]) -> tuple[list[tuple[str, int, str, float]], dict[str, float], float]:
    """Unit TF-IDF weights (licence, notice, term, weight), each term's IDF, and that of unknown terms.

    A term counts once in each notice.
    """
    texts = [(name, sorted(set(notice_words(t)))) for name, all_ in notices.items() for t in all_]
    spread: dict[str, int] = {}
    for _, words in texts:
        for w in words:
            spread[w] = spread.get(w, 0) + 1
    idf = {w: math.log((1 + len(texts)) / (1 + n)) + 1 for w, n in spread.items()}
    rows = []
    for i, (name, words) in enumerate(texts):
        size = math.sqrt(sum(idf[w] ** 2 for w in words))
        rows += [(name, i, w, idf[w] / size) for w in words]
    return rows, idf, math.log(1 + len(texts)) + 1


def telling_terms(rows: Sequence[tuple[str, int, str, float]], least: float) -> list[str]:
    """Terms of which every passage that reaches the cosine ``least`` holds one.

    A passage without them gets at most the length of what is left of a notice.
    Each notice gives up its heaviest terms until too little of it is left,
    short words and numbers last, because they are frequent in any text.
    """
    chosen: set[str] = set()
    notices: dict[int, list[tuple[str, float]]] = {}
    for _, i, word, value in rows:
        notices.setdefault(i, []).append((word, value))
    for own in notices.values():
        left = sum(v * v for w, v in own if w not in chosen)
        for word, value in sorted(own, key=lambda r: (r[0][0].isdigit(), len(r[0]) < 5, -r[1], r[0])):
            if left < least * least * 0.999:
                break
            if word not in chosen:
                chosen.add(word)
                left -= value * value
    return sorted(chosen)


def search_terms(
    rows: Sequence[tuple[str, int, str, float]], telling: Sequence[str], frequency: Mapping[str, int]
) -> set[str]:
    """Terms of which every text that states a notice holds one, rare ones in ``frequency`` where possible.

    A passage must hold a telling term of its notice and also more than half of
    all its terms, so one of any half of them. The rarer choice is taken.
    """
    notices: dict[int, list[str]] = {}
    for _, i, word, _ in rows:
        notices.setdefault(i, []).append(word)
    often = lambda word: math.inf if word[0].isdigit() else frequency.get(word, 0)
    found: set[str] = set()
    for own in notices.values():
        half = sorted(own, key=lambda w: (often(w), -len(w), w))[: len(own) - len(own) // 2]
        choices = [set(half), set(telling) & set(own)]
        found |= min(choices, key=lambda c: (sum(often(w) for w in c - found), len(c - found)))
    return found


def term_frequency(texts: DataFrame, terms: Sequence[str]) -> dict[str, int]:
    """In how many of ``SAMPLE_TEXTS`` texts each term stands. It only decides where to look first."""
    some = texts.select("text").limit(SAMPLE_TEXTS).select(F.explode(F.array_distinct(page_words(F.col("text")))).alias("term"))
    return {r.term: r["count"] for r in some.where(F.col("term").isin(list(terms))).groupBy("term").count().collect()}


def page_text(html: Column) -> Column:
    """The visible text of a page."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, r"(?i)</?(p|div|br|li|ul|ol|h[1-6]|tr|td|table|article|section|header|footer|nav|title)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    return F.regexp_replace(text, r"&#?[A-Za-z0-9]+;", " ")


def stated(texts: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, least: float = LEAST_COSINE) -> DataFrame:
    """The licence that each id's text states: ``id``, ``license``, ``similarity``.

    ``texts`` has ``id`` and ``text``. Ids without a notice are left out. If a text
    holds several notices, the one with the most weight in it counts, so a clause
    of a licence goes before a mention of another; then the first licence by name.
    A notice's numbers and variant words, as in BY-NC 4.0, must all be there, and
    more than half of its words.
    """
    rows, idf, unknown = weights(notices)
    telling = telling_terms(rows, least)
    sources = [(name, notice_words(t)) for name, all_ in notices.items() for t in all_]
    longest = max(len(words) for _, words in sources)
    anchors = []
    for name, words in sources:
        terms = sorted(set(words))
        size = math.sqrt(sum(idf[w] ** 2 for w in terms))
        marks = [w for w in terms if w[0].isdigit() or w in _VARIANTS]
        anchors += [(w, name, i, len(words), [(t, idf[t]) for t in terms], size, marks) for i, w in enumerate(words) if w in telling]
    # One row per telling word of the notices: small whatever the corpus.
    schema = "term string, license string, offset int, n int, terms array<struct<word: string, idf: double>>, size double, marks array<string>"
    known = F.broadcast(texts.sparkSession.createDataFrame(anchors, schema))

    # A set of words is looked up much faster than a pattern of as many choices.
    search = search_terms(rows, telling, term_frequency(texts, list(idf)))
    search = {part for term in search for part in re.split(_BETWEEN, term)}.union(_OTHER_SPELLINGS)
    plain = F.lower("text")
    near = texts.where(F.contains(plain, F.lit("licence")) | F.arrays_overlap(F.split(plain, _BETWEEN), F.lit(sorted(search))))
    # Empty words in front let every passage start inside the array.
    words = near.select("id", F.concat(F.array_repeat(F.lit(""), longest), page_words(F.col("text"))).alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("term"), i.alias("at"))), lambda s: s.term.isin(telling))
    around = F.transform(places, lambda s: F.struct(s.term.alias("term"), F.slice("words", s["at"] - longest + 1, 2 * longest).alias("around")))
    met = words.select("id", F.explode(around).alias("s")).select("id", "s.term", "s.around").join(known, "term")
    passage = F.array_remove(F.array_distinct(F.slice("around", longest + 1 - F.col("offset"), F.col("n"))), "")
    met = met.select("id", "license", "terms", "size", "marks", passage.alias("passage"))

    total = lambda values, square: F.aggregate(values, F.lit(0.0), lambda sum_, v: sum_ + square(v) * square(v))
    common = total(F.filter("terms", lambda t: F.array_contains("passage", t.word)), lambda t: t.idf)
    variants = F.array_intersect("passage", F.lit(_VARIANTS))
    fits = (F.size(F.array_except("marks", "passage")) == 0) & (F.size(F.array_except(variants, "marks")) == 0)
    # One heavy word is near to a short notice, such as the German "mit" again and again.
    fits &= 2 * F.size(F.filter("terms", lambda t: F.array_contains("passage", t.word))) > F.size("terms")
    met = met.where(fits).withColumn("common", common).where(F.col("common") >= least * least * 0.999 * F.col("size") * F.col("size"))
    idfs = F.map_from_arrays(F.lit(list(idf)), F.lit(list(idf.values())))
    length = F.sqrt(total("passage", lambda w: F.coalesce(idfs[w], F.lit(unknown))))
    found = met.select("id", "license", "common", F.round(F.col("common") / length / F.col("size"), 6).alias("similarity"))
    order = F.struct(-F.round("common", 6), -F.col("similarity"), "license")
    best = F.min_by(F.struct("similarity", "license"), order)
    return found.where(F.col("similarity") >= least).groupBy("id").agg(best.alias("b")).select("id", "b.license", "b.similarity")


def page_licenses(pages: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """Every page's licence: ``page_id``, ``path``, ``license``, ``similarity``, ``stated_in``.

    ``stated_in`` is the page itself or the directory from which the licence is
    inherited. All three are null where nothing is stated. A null or empty page
    can inherit; a null address can't. Repeated rows are kept.
    """
    path = F.regexp_replace(F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*$", "")
    placed = pages.select("page_id", path.alias("path"))
    # Exploded from an array of one, a text is taken out of its page only once,
    # although it is searched before it is used.
    texts = pages.select(F.col("page_id").alias("id"), F.explode(F.array(page_text(F.col("html")))).alias("text"))
    own = stated(texts, notices).withColumnRenamed("id", "page_id")
    # Read three times below, so the pages' texts are looked at only once.
    known = staged(placed.join(own, "page_id", "left"), "stated-licenses")

    name = F.element_at(F.split("path", "/"), -1)
    folder = F.regexp_replace("path", "/[^/]*$", "")
    speaks = known.where(F.col("license").isNotNull() & F.col("path").contains("/") & name.rlike(_SPEAKS_FOR_DIRECTORY))
    folders = speaks.select(folder.alias("above"), F.struct("license", "similarity").alias("l"), "page_id")
    folders = folders.groupBy("above").agg(F.min_by("l", F.struct(-F.col("l.similarity"), "page_id")).alias("l"))

    parts = F.split(folder, "/")
    above = F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    silent = known.where(F.col("license").isNull() & F.col("path").contains("/")).select("path").distinct()
    taken = silent.select("path", above.alias("above")).join(folders, "above")
    nearest = taken.groupBy("path").agg(F.max_by(F.struct("above", "l"), F.length("above")).alias("near"))
    found = known.join(nearest, "path", "left")
    inherits = F.col("license").isNull()
    return found.select(
        "page_id",
        "path",
        F.coalesce("license", "near.l.license").alias("license"),
        F.coalesce("similarity", "near.l.similarity").alias("similarity"),
        F.when(inherits, F.col("near.above")).otherwise(F.col("path")).alias("stated_in"),
    )


def page_licenses_query(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every page, stated by itself or inherited from a directory."""
    return page_licenses(read(spark, folder, "pages"))
