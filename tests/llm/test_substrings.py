"""Passages that occur twice are cut exactly, against a count of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from logscope.llm.substrings import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts: list[str | None], window: int) -> list[list[str]]:
    words = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append([x for j, x in enumerate(w) if j not in gone])
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Random words with copied, edited and repeated stretches, made up for this test."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["é", "the", "of", "A", "a", "Ünd", "x" * 9]) + str(rng.randrange(40))
    passages = [[word() for _ in range(rng.randrange(5, 60))] for _ in range(6)]
    texts: list[str | None] = [None, "", " \t\n", "one", "one", "same " * 90, "same " * 13]
    for _ in range(40):
        w = []
        for _ in range(rng.randrange(1, 6)):
            part = list(rng.choice(passages)) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(1, 40))]
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = "edited"
            w += part
        texts.append("".join(x + rng.choice([" ", "\n", "  ", "\x0b", "  "]) for x in w))
    return texts + texts[20:24]


@pytest.mark.parametrize(("seed", "window"), [(1, 12), (2, 12), (3, 5), (4, 35)])
def test_equals_a_count_of_every_run(spark, seed, window):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words long").repartition(5)
    rows = {r.doc_id: r for r in remove_repeats(docs, window).collect()}
    assert len(rows) == len(texts)
    for i, kept in enumerate(expected(texts, window)):
        assert WORD.findall(rows[i].text or "") == kept
        n = len(WORD.findall(texts[i] or ""))
        assert (rows[i].n_words, rows[i].n_removed) == (n, n - len(kept))
    assert rows[0].text is None


def test_repeated_rows_null_ids_and_odd_column_names(spark):
    long = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame(
        [(1, long, "a"), (1, long, "a"), (None, "only once " + long[:20], "b"), (None, None, None)],
        "id long, body string, `row_key` string",
    )
    out = remove_repeats(docs, 35, "id", "body")
    assert out.columns == ["id", "body", "row_key", "n_words", "n_removed"]
    assert sorted((r.n_words, r.n_removed, r.row_key) for r in out.collect() if r.row_key) == [(9, 0, "b"), (50, 50, "a"), (50, 50, "a")]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
