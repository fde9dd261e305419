"""Licence notices: known wordings, exact places of phrases, and notices inside longer ones."""

from __future__ import annotations

import random
import re

import pytest

from logscope.llm.licenses import labels_of, rules, scan_licenses

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
SCHEMA = "doc_id long, text string, w long, words string, found long, notices string"


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "w", 2, "n") for i, t in enumerate(texts)], SCHEMA)
    out = scan_licenses(docs, PHRASES).withColumn("labels", labels_of())
    assert out.columns[:5] == ["doc_id", "text", "w", "words", "found"]
    return sorted(out.collect(), key=lambda r: r.doc_id)


@pytest.mark.parametrize("text,labels", [
    ("Released under the MIT License.", ["mit"]),
    ("Licensed under the Apache License, Version 2.0 (the 'License')", ["apache-2"]),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3"]),
    ("either version of the GNU Lesser General Public License v2.1 or later", ["lgpl-2.1"]),
    ("SPDX-License-Identifier: AGPL-3.0-or-later", ["agpl-3"]),
    ("A 3-Clause BSD License and the Mozilla Public License 2.0", ["bsd-3-clause", "mpl-2"]),
    ("Creative Commons Attribution-ShareAlike 4.0", ["cc-by-sa"]),
    ("the license of the driver was taken, mit anderen Worten: apache helicopters", []),
    ("(c) 2020. All rights reserved.", ["all-rights-reserved"]),
    ("", []),
    (None, []),
])
def test_known_notices(spark, text, labels):
    (row,) = scan(spark, [text])
    assert row.labels == labels
    assert all(0 < n.worth <= 1 and 0 <= n.first <= n["last"] < row.n_words for n in row.notices)


def test_phrases_equal_a_plain_search(spark):
    """Texts are made up from the phrases' words, so that phrases overlap and nearly occur."""
    rng = random.Random(5)
    words = "under the MIT license Apache version 2 cc by nc é the license".split()
    texts = ["".join(rng.choice(words) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n)) for n in [0, 1, 2, 3, 4, 400, 20_000]]
    texts += ["apache license version 2 " * 3000, "x" * 100_000, "under the mit license"] + ["cc by nc"] * 3
    for row, text in zip(scan(spark, texts), texts, strict=True):
        found = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        wanted = sorted((i, label) for p, label in PHRASES.items() for i in range(len(found)) if found[i : i + len(p.split())] == p.split())
        assert (row.n_words, [tuple(s) for s in row.stated]) == (len(found), wanted)


def test_notice_inside_a_longer_one_is_part_of_it(spark):
    alone, inside = scan(spark, ["General BSD license", "licensed under the terms of the GNU Lesser General Public License version 3 or later"])
    assert alone.labels == ["bsd"]
    assert [(n.first, n["last"], n.label) for n in inside.notices] == [(0, 14, "lgpl-3")]


def test_there_are_hundreds_of_rules_and_each_fits_its_own_name(spark):
    table = rules()
    assert sum(map(len, table.values())) > 300
    assert all(re.compile(r["pattern"]) and f"@{word}" in r["pattern"] for word, some in table.items() for r in some)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA), PHRASES).count() == 0
