"""Benchmark passages found in documents, against a search for every run of words."""

from __future__ import annotations

import re

import pytest

from logscope.llm.phrase_index import build_index, find_contamination, item_terms, proximity_matches, rarest_terms

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def expected(texts: list[str | None], items: list[tuple]) -> list[tuple]:
    runs: dict[tuple, set] = {}
    for item_id, text in items:
        w = WORD.findall((text or "").translate(FOLD))
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            runs.setdefault(tuple(w[i : i + n]), set()).add(item_id)
    out = []
    for text in texts:
        w, hit, ids = WORD.findall((text or "").translate(FOLD)), set(), set()
        for n in {len(r) for r in runs}:
            for i in range(len(w) - n + 1):
                if found := runs.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    ids |= found
        out.append((len(w), len(hit), sorted(str(i) for i in ids if i is not None)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_a_search_for_every_run(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/{folder}/benchmark.parquet")
    rows = docs.collect()
    want = expected([r.text for r in rows], [tuple(r) for r in items.select("item_id", "text").collect()])
    out = find_contamination(docs, items).collect()
    assert any(n for _, n, _ in want)
    key = lambda i, t: (i is not None, i or 0, t or "")
    assert sorted((key(r.doc_id, r.text), r.n_words, r.n_hit, r.item_ids) for r in out) == sorted((key(r.doc_id, r.text), *w) for r, w in zip(rows, want, strict=True))


def test_short_odd_and_overlapping_items(spark):
    # texts and items made up for this test
    items = [(1, "a b"), (2, "A, a a"), (3, ""), (4, None), (None, "Zwölf Öl"), (5, " ".join(f"w{i}" for i in range(20))), (5, "x_y"), (6, "solo"), (1, "a b")]
    long = " ".join(f"w{i}" for i in range(14))
    texts = [None, "", "!!", "a a a a b", "zwölf öl ZWÖLF", long + " w15 " + long, long[:-4], "x-y solo", "b a", "solo " * 3000]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    out = sorted(find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect())
    assert [(r.n_words, r.n_hit, r.item_ids) for r in out] == expected(texts, items)


def test_long_text_that_repeats_an_items_words_everywhere(spark):
    """A made-up item of two words in turn lies at every second place of a text of the same two words."""
    items = [(1, "tick tock " * 60), (2, "tick"), (3, "tock tick " * 4 + "boom")]
    texts = ["tick tock " * 20_000, "tick tock " * 300 + "x " + "tock tick " * 5, "tock " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = sorted(find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect())
    assert [(r.n_words, r.n_hit, r.item_ids) for r in out] == expected(texts, items)


def test_proximity_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "red green blue black white")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "red x green y y blue z black white"), (2, "white and " + "far " * 60 + "red")], "doc_id long, text string")
    places = item_terms(items)
    index = build_index(docs, places)
    found = proximity_matches(index, rarest_terms(places, index, 13), share=1.0)
    near = docs.selectExpr("xxhash64(doc_id, text) as row_key", "doc_id").join(found, "row_key")
    assert [(r.doc_id, r.found) for r in near.collect()] == [(1, 2)]
    assert find_contamination(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in find_contamination(docs, items.limit(0)).collect()] == [0, 0]
