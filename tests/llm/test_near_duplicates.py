"""Groups of near-duplicates equal those found by comparing every pair of documents."""

from __future__ import annotations

import random
import re

import pytest

from logscope.llm import near_duplicates as nd
from logscope.llm.components import connected_components
from logscope.workspace import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> frozenset:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = WORD.findall(folded)
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def expected(texts: list[str | None]) -> list[tuple[int, int]]:
    sets, head = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i: int) -> int:
        while head[i] != i:
            i = head[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                head[y] = x
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def made_up_texts() -> list[str | None]:
    """Originals with copies edited once or often, made up for this test."""
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(300))
    texts: list[str | None] = [None, "", "  ", "a b", "A b", "a b c", "É a", "é a", "x " * 4000]
    for length in (6, 30, 120, 400):
        for _ in range(4):
            base = [word() for _ in range(length)]
            for _ in range(14):
                copy = list(base)
                for _ in range(rng.randrange(0, 1 + length // 25)):
                    copy[rng.randrange(length)] = word()
                texts.append((" " if rng.random() < 0.5 else "\n").join(copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_comparing_all_pairs(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(nd, "BUCKET_BLOCK", 3)
        monkeypatch.setattr(nd, "CLUSTER_BLOCK", 700)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in nd.near_duplicates(docs).collect()}
    want = expected(texts)
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == want
    assert all(found[i].kept == (i == want[i][1]) for i in range(len(texts)))


def test_repeated_rows_and_null_ids(spark):
    rows = [(2, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, None), (3, None)]
    out = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in out) == [(0, 0, True), (0, 2, False), (2, 2, True), (2, 2, True), (3, 3, True)]


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 40)] + [(50, 51), (51, 52), (52, 50), (5, 5), (51, 50), (None, 3)]
    random.Random(1).shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test"))
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(10, 40)]} | {50: 50, 51: 50, 52: 50}
    assert {r.node: r.component for r in found.collect()} == want and found.count() == len(want)


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "x"), (2, "a  b c d e F", "y"), (2, "a  b c d e F", "y"), (2, "other words", "z"), (None, None, None), (4, "", "w")]
    out = nd.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, row_key string"))
    assert out.columns == ["doc_id", "text", "row_key"]
    assert sorted(r.row_key or "" for r in out.collect()) == ["", "w", "y", "z"]
