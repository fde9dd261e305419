"""The columns that whole-table jobs derive from their operators, against plain Python over the same rows."""

from __future__ import annotations

import os
import re
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from logscope.llm import jobs
from logscope.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, tables):
    return {r.doc_id: r.text or "" for r in read_table(spark, tables, "documents").collect()}


def test_encoded_documents(spark, tables, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {}
    for i, text in docs.items():
        ids = library.encode(text, add_special_tokens=False).ids
        want[i] = (len(ids), digest(b"".join(x.to_bytes(4, "little") for x in ids)), digest(library.decode(ids, skip_special_tokens=False)))
    assert {r[0]: tuple(r[1:]) for r in jobs.encode_documents(spark, tables).collect()} == want


def test_words_kept_beside_repeated_passages(spark, tables, docs):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in docs.items()}
    starts: dict = {}
    for w in words.values():
        for at in range(len(w) - 34):
            run = tuple(w[at : at + 35])
            starts[run] = starts.get(run, 0) + 1
    want = {}
    for i, w in words.items():
        gone = {x for at in range(len(w) - 34) if starts[tuple(w[at : at + 35])] > 1 for x in range(at, at + 35)}
        want[i] = (len(w), len(gone), digest(" ".join(x for at, x in enumerate(w) if at not in gone)))
    assert {r[0]: tuple(r[1:4]) for r in jobs.remove_repeated_passages(spark, tables).collect()} == want


def test_license_columns(spark, tables, docs):
    rows = {r.doc_id: r for r in jobs.document_licenses(spark, tables).collect()}
    assert rows.keys() == docs.keys()
    for i, text in docs.items():
        w, r = WORD.findall(text.translate(FOLD)), rows[i]
        places = [(at, label) for p, label in jobs.LICENSE_PHRASES.items() for at in range(len(w)) if w[at : at + len(p.split())] == p.split()]
        at = [p[0] for p in places]
        labels = sorted({p[1] for p in places})
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (len(w), len(at), min(at, default=None), max(at, default=None), ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1 and r.labels == ",".join(sorted(r.labels.split(",")))
