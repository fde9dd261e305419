"""Ids and decoded texts equal the tokenizers library's, for whole tables and for odd texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from logscope.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(FILE)


def odd_texts() -> list[str]:
    """Long stretches without spaces and rare characters, made up for this test."""
    rng = random.Random(3)
    letters = "aaabcdeéèñßστΣİıǅ的日本語한국어кириллица0123456789''\"!?.,-_<|>̧́‍  \x0b\x1c\x85😀👩‍🚀"
    texts = ["", " ", "\n\n", "<|endoftext|>", "x<|endoftext|><|startoftext|>y" * 9, "<|ENDOFTEXT|>" * 5, "a" * 5000, "don't" * 50, "é" * 60, "각" * 40, "ΑΣ ΑΣ", "the" * 400]
    for n in (5, 13, 14, 30, 60, 200, 1000):
        texts += ["".join(rng.choice(letters) for _ in range(n)) for _ in range(40)]
        texts += ["".join(rng.choice(["ing", "th", "er", "tion", "'s", "<|endoftext|>", "ly", "É", " "]) for _ in range(n)) for _ in range(20)]
    return texts


def test_odd_texts_equal_the_library(library):
    run, texts = bpe.Encoder(open(FILE, encoding="utf-8").read()), odd_texts()
    for text, ids in zip(texts, run.encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert run.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_strings_of_mixed_scripts_and_marks_equal_the_library(library):
    """Random short strings, made up for this test; some letters leave an accent behind when they are normalised."""
    rng = random.Random(11)
    letters, marks = "aTARıİiŞğéÉẞßΣσДйЇǅŉŰ1日ﬁ한̇", ".,!?;:%$&*#'\"-() \n"
    texts = ["TARİHİ.", "Mİ?", "İ!", "İ", "Mİ."] + ["".join(rng.choice(letters if rng.random() < 0.7 else marks) for _ in range(rng.randint(1, 12))) for _ in range(30_000)]
    ids = bpe.Encoder(open(FILE, encoding="utf-8").read()).encode(texts)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, i, w in zip(texts, ids, want, strict=True) if np.frombuffer(i, "<u4").tolist() != w] == []


def test_vocabulary_that_keeps_spaces_is_refused():
    keeps = Tokenizer(models.BPE({c: i for i, c in enumerate("abWord .\n?!Ġ12")}, []))
    keeps.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    with pytest.raises(ValueError, match="on their own"):
        bpe.Encoder(keeps.to_str())


def test_table_equals_the_library(spark, data_dir, library):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "n_chars")
    texts = {r.doc_id: r.text for r in docs.collect()}
    out = bpe.encode_texts(docs, FILE)
    assert out.columns == ["doc_id", "n_chars", "n_tokens", "ids", "decoded"]
    for r in out.collect():
        want = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_null_text_and_clashing_columns(spark):
    out = bpe.encode_texts(spark.createDataFrame([(None, "mine")], "text string, ids string"), FILE)
    assert [tuple(r) for r in out.collect()] == [(0, bytearray(), "")]
    assert bpe.encode_texts(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
