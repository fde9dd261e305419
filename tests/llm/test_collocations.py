"""Collocations equal plain counting, however the counts are spread over tasks."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from logscope.llm import collocations
from logscope.llm.collocations import build, collocations as find, count_runs, cut, unite
from logscope.workspace import Scratch

SCHEMA = "doc_id long, text string, lang string, n long, word string"


def expected(rows, size, least, share):
    """Every phrase counted and scored one by one."""
    runs, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        of_lang = runs.setdefault(lang, Counter())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", folded):
            words = tuple(w for w in re.split(r"[\t ]", piece) if w)
            total[lang] += len(words)
            of_lang.update(words[i : i + k] for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in runs.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= share * a for q, b in phrases.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:size], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up(n, seed=3):
    """Made-up texts with few words, so that many phrases repeat and tie."""
    rng = random.Random(seed)
    words = ["a", "B", "b", "ça", "İt", "x-1", "(c)", "of", "the", " "]
    marks = [" ", " ", " ", "\t ", ". ", "\n", ",", "\x0b", "!"]
    return [("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60))), rng.choice(["en", "en", "de", None, ""])) for _ in range(n)]


@pytest.mark.parametrize("size,least,share", [(2000, 3, 50), (7, 2, 90)])
def test_equals_plain_counting(spark, size, least, share):
    rows = [*made_up(150), *[("hot pair here", "en")] * 200, (None, "en"), ("", None), ("end of it " * 3000, "fr"), ("one", "und")]
    docs = spark.createDataFrame([(1, t, lang, 5, "w") for t, lang in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, find(docs, size, least, share).collect())) == expected(rows, size, least, share)


def test_several_steps_of_union_change_nothing(spark):
    texts = spark.createDataFrame([(t, lang or "und") for t, lang in made_up(80)], "text string, lang string").repartition(6)
    whole = count_runs(texts, 2, Scratch(spark, "test"))
    stepwise = count_runs(texts, 2, Scratch(spark, "test"), range_bytes=500, fanout=3)
    runs = [sorted(map(repr, c.where("size > 0").collect())) for c in (whole, stepwise)]
    assert runs[0] == runs[1] and runs[0]
    assert whole.where("size = 0").groupBy("lang").sum("n").exceptAll(stepwise.where("size = 0").groupBy("lang").sum("n")).isEmpty()


def test_words_that_share_a_key_are_noticed():
    one = build([b"red blue"], "en")
    clash = one._replace(key=np.repeat(one.key[:1], 2))
    parts = collocations._packed(cut(clash, 1), "en")
    assert unite(parts).words.to_pylist() == one.words.to_pylist()
    assert collocations._frequent(1)(parts).column("size").to_pylist() == [-1]


def test_scores_beyond_64_bits(spark):
    big = spark.createDataFrame([(3_000_000_000, 3_000_000_001, 4_000_000_000)], "n long, l long, r long")
    assert big.select(collocations._score("n", "l", "r")).first()[0] == 10**6 * 3_000_000_000**2 // (3_000_000_001 * 4_000_000_000)


def test_empty_table(spark):
    assert find(spark.createDataFrame([], SCHEMA)).count() == 0
