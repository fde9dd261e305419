"""Phrases whose words stand together far more often than apart, from exact counts over a whole corpus.

Each shard of texts becomes a weighted acyclic automaton: reading the words of a
run of one to three words leads to a state whose weight is how often the run
occurs. The automaton is built level by level from the shard's sorted runs, so
that runs share the states of their common beginning. Shards are then united:
the parts of all automata that lie in one range of beginnings meet in one task,
which adds up their weights. Runs rarer than asked for are left out only then.
At last each phrase is composed with the counts of its parts to get its score.

Words are labelled by 64-bit keys. The spelling travels with the key, so two
words with one key are noticed, and the count starts again with other keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.workspace import Scratch

SHARD_BYTES = 8 << 20  # text that one automaton is built from
FANOUT = 2048  # ranges that one automaton is cut into at once

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_APART = np.zeros(256, bool)  # bytes between words
_APART[[9, 32, *b".,;:!?\n\x0b\x0c\r"]] = True
_BREAK = np.zeros(256, bool)  # bytes that no phrase reaches across
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True


class Automaton(NamedTuple):
    """Weights of runs of words. States of one word are sorted by key, the others by beginning and last word."""

    words: pa.Array  # spelling of each word
    key: np.ndarray
    n1: np.ndarray
    first: np.ndarray  # keys of the words of each pair, and its weight
    second: np.ndarray
    n2: np.ndarray
    pair: np.ndarray  # for each run of three: the place of its beginning among the pairs
    third: np.ndarray
    n3: np.ndarray


STORED = "words binary, key binary, n1 binary, first binary, seconds binary, second binary, n2 binary, thirds binary, third binary, n3 binary"
RUNS = "lang string, size int, a long, b long, c long, n long, word string"


def _spelled(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of the piece that each stands in."""
    data = _LOWER[np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)]
    apart = _APART[data]
    edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[~apart])])
    return words, np.searchsorted(np.flatnonzero(_BREAK[data]), start)


def build(texts: list[bytes], lang: str, seed: int = 0) -> Automaton:
    """The automaton of one shard of texts."""
    spelled, piece = _spelled(texts)
    coded = spelled.dictionary_encode()
    salt = f"{seed}:{lang}\0".encode()
    key = np.frombuffer(b"".join([blake2b(salt + w, digest_size=8).digest() for w in coded.dictionary.to_pylist()]), np.uint64)
    order = np.argsort(key)
    place = np.empty(len(key), np.int64)
    place[order] = np.arange(len(key))
    at = place[coded.indices.to_numpy()]
    key, m = key[order], len(key)
    two = np.flatnonzero(piece[1:] == piece[:-1])
    pairs, begins, n2 = np.unique(at[two] * m + at[two + 1], return_inverse=True, return_counts=True)
    further = np.flatnonzero(two[1:] == two[:-1] + 1)  # both pairs of a run of three lie in one piece
    runs, n3 = np.unique(begins[further] * m + at[two[further] + 2], return_counts=True)
    m = max(m, 1)
    return Automaton(coded.dictionary.take(pa.array(order)), key, np.bincount(at, minlength=len(key)), key[pairs // m], key[pairs % m], n2, runs // m, key[runs % m], n3)


def cut(whole: Automaton, ranges: int) -> Iterator[tuple[int, dict[str, bytes]]]:
    """The automaton's parts by range of beginnings, packed for the shuffle.

    The range follows from the first two words, so even the runs that start with one very common word are spread.
    """
    top = np.uint64(32)
    of_word = ((whole.key >> top) * np.uint64(ranges)) >> top
    of_pair = ((((whole.first >> top) + (whole.second >> top)) & np.uint64(0xFFFFFFFF)) * np.uint64(ranges)) >> top
    fans = np.bincount(whole.pair, minlength=len(whole.first))
    words, pairs, runs = (np.argsort(r, kind="stable") for r in (of_word, of_pair, of_pair[whole.pair]))
    limits = np.arange(ranges + 1, dtype=np.uint64)
    cuts = [np.searchsorted(r[o], limits) for r, o in ((of_word, words), (of_pair, pairs), (of_pair[whole.pair], runs))]
    for i in range(ranges):
        w, p, r = (o[c[i] : c[i + 1]] for o, c in zip((words, pairs, runs), cuts, strict=True))
        if len(w) or len(p):
            starts = np.flatnonzero(np.diff(whole.first[p], prepend=~whole.first[p[:1]]))
            yield i, {
                "words": b"\n".join(whole.words.take(pa.array(w)).to_pylist()),
                "key": whole.key[w].tobytes(),
                "n1": whole.n1[w].astype(np.int64).tobytes(),
                "first": whole.first[p][starts].tobytes(),
                "seconds": np.diff(starts, append=len(p)).astype(np.int32).tobytes(),
                "second": whole.second[p].tobytes(),
                "n2": whole.n2[p].astype(np.int64).tobytes(),
                "thirds": fans[p].astype(np.int32).tobytes(),
                "third": whole.third[r].tobytes(),
                "n3": whole.n3[r].astype(np.int64).tobytes(),
            }


def _summed(keys: tuple[np.ndarray, np.ndarray], n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct pair of keys stands first in sorted order, the sum of ``n`` for it, and its number for each row."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = (keys[0][order][1:] != keys[0][order][:-1]) | (keys[1][order][1:] != keys[1][order][:-1])
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    return order[starts], np.add.reduceat(n[order], starts) if len(starts) else n[:0], number


def unite(parts: pa.Table) -> Automaton:
    """One automaton whose weights are the sums over all parts; words that share a key stay apart."""

    def read(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(parts.column(name).to_pylist()), kind)

    key, n1, second = read("key", np.uint64), read("n1", np.int64), read("second", np.uint64)
    words = pa.array([w for p in parts.column("words").to_pylist() if p for w in p.split(b"\n")], pa.large_binary())
    coded = words.dictionary_encode()
    spelling = coded.indices.to_numpy().astype(np.uint64)
    at, n1, _ = _summed((key, spelling), n1)
    first = np.repeat(read("first", np.uint64), read("seconds", np.int32))
    pairs, n2, number = _summed((first, second), read("n2", np.int64))
    begins, third = np.repeat(number, read("thirds", np.int32)), read("third", np.uint64)
    runs, n3, _ = _summed((begins, third), read("n3", np.int64))
    return Automaton(words.take(pa.array(at)), key[at], n1, first[pairs], second[pairs], n2, begins[runs], third[runs], n3)


def _packed(parts: Iterator[tuple[int, dict[str, bytes]]], lang: str) -> pa.Table:
    rows = [{"lang": lang, "range": i, **part} for i, part in parts]
    kinds = {"lang": pa.string(), "range": pa.int32()} | dict.fromkeys([c.split()[0] for c in STORED.split(", ")], pa.binary())
    return pa.Table.from_pylist(rows, pa.schema(kinds.items()))


def _shards(ranges: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[str, list[bytes]] = {}
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, some in texts.items():
                yield from _packed(cut(build(some, lang, seed), ranges), lang).to_batches()
            texts.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist(), strict=True):
                texts.setdefault(lang, []).append(text)
                held += len(text)
                if held >= SHARD_BYTES:
                    yield from flush()
                    held = 0
        yield from flush()

    return run


def _finer(times: int, ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Unites some parts of one range and cuts them into ``times`` as many ranges."""

    def run(parts: pa.Table) -> pa.Table:
        return _packed(cut(unite(parts), ranges * times), parts.column("lang")[0].as_py())

    return run


def _frequent(least: int) -> Callable[[pa.Table], pa.Table]:
    """Unites all parts of one range; gives its runs of ``least`` occurrences or more, and the sum of all words as a run of size 0."""

    def run(parts: pa.Table) -> pa.Table:
        whole = unite(parts)
        if (np.diff(whole.key) == 0).any():  # a row of size -1 says that two words share a key
            sizes, keys, n, words = [np.array([-1])], [[np.zeros(1, np.uint64)] * 3], [np.zeros(1, np.int64)], pa.array([None], pa.string())
        else:
            w, p, r = (np.flatnonzero(x >= least) for x in (whole.n1, whole.n2, whole.n3))
            none = [np.zeros(len(x), np.uint64) for x in (w, p)]
            keys = [[np.zeros(1, np.uint64)] * 3, [whole.key[w], none[0], none[0]], [whole.first[p], whole.second[p], none[1]], [whole.first[whole.pair[r]], whole.second[whole.pair[r]], whole.third[r]]]
            n = [whole.n1.sum(keepdims=True), whole.n1[w], whole.n2[p], whole.n3[r]]
            sizes = [np.full(len(x), i) for i, x in enumerate(n)]
            words = pa.concat_arrays([pa.nulls(1, pa.string()), whole.words.take(pa.array(w)).cast(pa.binary()).cast(pa.string()), pa.nulls(len(p) + len(r), pa.string())])
        a, b, c = (pa.array(np.concatenate(k).view(np.int64)) for k in zip(*keys, strict=True))
        size = pa.array(np.concatenate(sizes).astype(np.int32))
        lang = pa.repeat(parts.column("lang")[0], len(size)).cast(pa.string())
        return pa.table([lang, size, a, b, c, pa.array(np.concatenate(n).astype(np.int64)), words], names=["lang", "size", "a", "b", "c", "n", "word"])

    return run


def count_runs(texts: DataFrame, least: int, scratch: Scratch, range_bytes: int = SHARD_BYTES, fanout: int = FANOUT) -> DataFrame:
    """Runs of one to three words that occur ``least`` times or more in their language.

    ``texts`` has ``lang`` and ``text``, neither null. Returns ``lang, size, a, b, c, n,
    word``: the keys of the run's words (0 past its end), its occurrences, and the
    spelling of single words. Rows of size 0 add up to all words of the language.
    A range of runs is counted in one task and comes from about ``range_bytes``
    of text; corpora that need over ``fanout`` ranges are united in several steps.
    """
    ranges = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // range_bytes)
    for seed in count():
        width = min(ranges, fanout)
        parts = texts.mapInArrow(_shards(width, seed), f"lang string, range int, {STORED}")
        while width < ranges:
            times = min(fanout, -(-ranges // width))
            # parts of one range are dealt to several tasks by the shard that they come from
            some = parts.withColumn("some", F.spark_partition_id() % times)
            parts = some.groupBy("lang", "range", "some").applyInArrow(_finer(times, width), f"lang string, range int, {STORED}")
            width *= times
        # a task takes about one range, however large the corpus is
        dealt = parts.repartition(max(ranges, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "lang", "range")
        runs = scratch.save("runs", dealt.groupBy("lang", "range").applyInArrow(_frequent(least), RUNS))
        if runs.where("size < 0").isEmpty():
            return runs
        scratch.drop("runs")


def _score(whole: str, left: str, right: str) -> Column:
    """How often the whole occurs against its parts, in millionths, rounded down; exact beyond 64 bits."""
    return F.expr(f"(1000000 * CAST({whole} AS DECIMAL(19)) * {whole}) DIV (CAST({left} AS DECIMAL(19)) * {right})")


def collocations(docs: DataFrame, size: int = 2000, least: int = 10, share: int = 50, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``size`` phrases of two or three words per language that hold together best.

    Words are split at spaces and tabs, with A to Z folded; phrases never reach
    across ``. , ; : ! ?`` or line breaks. A phrase counts if it occurs ``least``
    times or more. Its score is that of its weakest cut into two parts: a million
    times its occurrences squared, divided by those of both parts. Phrases that
    stand inside a longer one in ``share`` percent of cases or more are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``: occurrences of the phrase,
    of the left and of the right part, and of all words. Null texts have no words; a
    null language counts as ``und``; repeated rows count each time; an empty
    table gives no rows. Other columns do not matter.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    runs = count_runs(texts, least, scratch)
    words, pairs = runs.where("size = 1"), runs.where("size = 2").select("lang", "a", "b", "n")
    threes = runs.where("size = 3").select("lang", "a", "b", "c", F.col("n").alias("whole"))

    def word(column: str) -> DataFrame:
        return words.select(F.col("a").alias(column), F.col("word").alias(f"word_{column}"), F.col("n").alias(f"n_{column}"))

    longer = threes.select("a", "b", "whole").unionByName(threes.select(F.col("b").alias("a"), F.col("c").alias("b"), "whole")).groupBy("a", "b").agg(F.max("whole").alias("longer"))
    free = pairs.join(longer, ["a", "b"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("n")))
    of_two = free.join(word("a"), "a").join(word("b"), "b").select(
        "lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("n").alias("a"), F.col("n_a").alias("l"), F.col("n_b").alias("r"), _score("n", "n_a", "n_b").alias("score")
    )
    begin, end = pairs.select("a", "b", F.col("n").alias("n_ab")), pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc"))
    parted = threes.join(begin, ["a", "b"]).join(end, ["b", "c"]).join(word("a"), "a").join(word("b"), "b").join(word("c"), "c")
    cuts = parted.withColumn("early", _score("whole", "n_a", "n_bc")).withColumn("late", _score("whole", "n_ab", "n_c"))
    late = F.col("late") < F.col("early")
    of_three = cuts.select(
        "lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("whole").alias("a"),
        F.when(late, F.col("n_ab")).otherwise(F.col("n_a")).alias("l"), F.when(late, F.col("n_c")).otherwise(F.col("n_bc")).alias("r"), F.least("early", "late").alias("score"),
    )
    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    # ranked in slices first, so that no task sorts all phrases of a language
    sliced = of_two.unionByName(of_three).withColumn("slice", F.pmod(F.hash("phrase"), F.lit(256)))
    heads = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*best))).where(F.col("rank") <= size)
    ranked = heads.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= size)
    total = runs.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
