"""Byte-pair encoding of whole texts, and decoding, equal to the tokenizers library's.

It serves vocabularies whose pre-tokenizer drops white space, so that the
stretches between spaces can be encoded on their own. A stretch longer than
``PART`` characters is cut into halves, and halves of halves. All parts are
encoded independently and then joined pair by pair: a window around the join is
encoded again, and grows until it holds a token that the left side also has and
one that the right side also has. Every two neighbouring tokens of the joined
sequence then stand side by side in some encoding made by the library, which
makes the whole sequence the one it would have given.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PART = 16
CACHE = 200_000  # stretches a worker remembers before it forgets those not met lately
LETTERS = 0x250  # Latin letters end here; they never merge with each other when normalised
_SPACES = re.compile("[ \n]+")
_MARKS = ".,!?;:%$&*#"  # never in one token with a letter before them, unless normalising leaves an accent in between
ALPHABETS = 0x500  # letters of the alphabets up to here are tried one by one
Tokens = list[tuple[int, int, int]]  # id, start, end


class Encoder:
    """Encodes with one vocabulary and remembers the stretches it has met."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}
        size = self._library.get_vocab_size(with_added_tokens=True)
        self._names = [self._library.id_to_token(i) for i in range(size)]
        self._closed = {chr(c) for c in range(65, ALPHABETS) if chr(c).isalpha() and self._normal(chr(c))[-1:].isalpha()}
        self._letters = {c: form for c in range(65, LETTERS) if chr(c).isalpha() and (form := self._form(chr(c)))}
        self._is_plain = re.compile(f"[{''.join(map(chr, self._letters))}]+").fullmatch
        self._refuse_unless_apart()

    def _refuse_unless_apart(self) -> None:
        """Raise an error for vocabularies whose tokens depend on white space or on marks after a word."""
        words = ["a", "Word", "naïve", "ДОМ", "12", "日本", "x-y"]
        pairs = [(a + end, gap, b) for a, b in zip(words, words[::-1], strict=True) for gap in (" ", "\n", "  \n") for end in ("", ".", "?!")]
        whole, apart, split = (
            [e.ids for e in self._library.encode_batch(texts, add_special_tokens=False)]
            for texts in ([a + gap + b for a, gap, b in pairs], [part for a, _, b in pairs for part in (a, b)], [part for w in words[:4] for part in (w, ".", w + ".")])
        )
        if whole != [a + b for a, b in zip(apart[::2], apart[1::2], strict=True)] or any(split[i] + split[i + 1] != split[i + 2] for i in range(0, len(split), 3)):
            raise ValueError("the vocabulary must encode words between spaces, and marks after them, on their own")

    def _normal(self, text: str) -> str:
        return self._library.normalizer.normalize_str(text) if self._library.normalizer else text

    def _form(self, letter: str) -> str:
        """How the vocabulary spells a letter; empty if it does not become one piece."""
        pieces = self._library.pre_tokenizer.pre_tokenize_str(self._normal(letter)) if self._library.pre_tokenizer else []
        return pieces[0][0] if len(pieces) == 1 else ""

    def _tokens(self, texts: list[str]) -> list[Tokens]:
        found = self._library.encode_batch(texts, add_special_tokens=False)
        return [[(i, *at) for i, at in zip(e.ids, e.offsets, strict=True)] for e in found]

    def _cut(self, text: str) -> int:
        """A place near the middle that separates neither a special token nor a letter from its accents; 0 if none."""
        at = len(text) // 2
        while at < len(text):
            inside = next((s for s in self._special if s in text[max(0, at - len(s) + 1) : at + len(s) - 1]), None)
            if inside:
                at = text.index(inside, max(0, at - len(inside) + 1)) + len(inside)
            elif unicodedata.combining(text[at]) or 0x1160 <= ord(text[at]) <= 0x11FF:
                at += 1
            else:
                return at
        return 0

    def _parts(self, text: str) -> list[str]:
        if len(text) <= PART or not (at := self._cut(text)):
            return [text]
        return self._parts(text[:at]) + self._parts(text[at:])

    def _join(self, left: tuple[str, Tokens], right: tuple[str, Tokens]) -> tuple[str, Tokens]:
        text, cut = left[0] + right[0], len(left[0])
        after = [(i, s + cut, e + cut) for i, s, e in right[1]]
        reach = 8
        while True:
            begin = max((s for _, s, _ in left[1] if s <= cut - reach), default=0)
            end = min((e for _, _, e in after if e >= cut + reach), default=len(text))
            window = [(i, s + begin, e + begin) for i, s, e in self._tokens([text[begin:end]])[0]]
            starts = [s for _, s, _ in window]
            whole = {t for t in window if starts.count(t[1]) == 1}  # bytes of one letter share its place
            first = next((t for t in window if t in whole and t in left[1]), None) if begin else (0, -1, -1)
            last = next((t for t in reversed(window) if t in whole and t in after and t[1] >= cut), None) if end < len(text) else (0, len(text), len(text))
            if first and last:
                joined = [t for t in left[1] if begin and t[1] <= first[1]] + [t for t in window if first[1] < t[1] <= last[1]]
                return text, joined + [t for t in after if t[1] > last[1]]
            reach *= 2

    def _encode_long(self, text: str) -> bytes:
        parts = self._parts(text)
        level = list(zip(parts, self._tokens(parts), strict=True))
        while len(level) > 1:
            level = [self._join(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        return np.array([i for i, _, _ in level[0][1]], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        split = [_SPACES.split(t) for t in texts]
        if len(self._known) > CACHE:
            self._older, self._known = self._known, {"": b""}
        known, older = self._known, self._older
        ends = {}
        for word in set().union(*split).difference(known):
            if word in older:
                known[word] = older[word]
                continue
            core = word.rstrip(_MARKS)
            ends[word] = (core, word[len(core) :]) if core and core[-1] in self._closed else (word, "")
        new = {w for pair in ends.values() for w in pair if w not in known}
        plain = {w for w in new if len(w) <= PART and self._is_plain(w)}
        tokenize, letters = self._library.model.tokenize, self._letters
        for word in plain:  # each letter is normalised by itself, and nothing is split
            known[word] = np.array([t.id for t in tokenize(word.translate(letters))], "<u4").tobytes()
        short = [w for w in new - plain if len(w) <= PART]
        for word, found in zip(short, self._library.encode_batch_fast(short, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, "<u4").tobytes()
        for word in new:
            if len(word) > PART:
                known[word] = self._encode_long(word)
        for word, (core, mark) in ends.items():
            known[word] = known[core] + known[mark]
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text that the library's ``decode`` gives, special tokens included."""
        found = np.frombuffer(ids, "<u4").tolist()
        if self._library.decoder is None:
            return " ".join(map(self._names.__getitem__, found))
        return self._library.decode(found, skip_special_tokens=False)


encoder = functools.lru_cache(maxsize=2)(Encoder)


def _encode(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    run = encoder(definition)
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            part = batch.slice(i, 256)
            ids = run.encode([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("rest"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array([run.decode(x) for x in ids], pa.string())], ["rest", "n_tokens", "ids", "decoded"])


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    ``tokenizer_file`` is a JSON definition for the tokenizers library, read
    once where the plan is built and sent to the workers. Returns the other
    input columns, then ``n_tokens long``, ``ids binary`` (little-endian unsigned
    32-bit integers) and ``decoded string``; input columns of these names are
    replaced. Null, empty and blank texts have no tokens and decode to an empty
    text. Special tokens that a text spells out are encoded as such. Vocabularies
    that encode words differently next to spaces or closing marks are refused.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    others = [c for c in docs.columns if c not in (text_col, "n_tokens", "ids", "decoded")]
    rest = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    rows = docs.select(rest.alias("rest"), F.col(text_col).alias("text"))
    kind = rows.schema["rest"].dataType.simpleString()
    out = rows.mapInArrow(lambda b: _encode(b, definition), f"rest {kind}, n_tokens long, ids binary, decoded string")
    return out.select(*[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(others)], "n_tokens", "ids", "decoded")
