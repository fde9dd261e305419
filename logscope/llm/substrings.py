"""Remove long passages that occur more than once in a corpus.

The corpus is read as a De Bruijn graph over words: every run of ``window``
consecutive words is an edge. An edge that occurs twice anywhere is repeated,
and all words it covers are removed, the first occurrence included.

Writing out each edge would multiply the text, so edges travel in pieces.
Consecutive edges of a document form one piece while the same short run of
words (the anchor, the one with the least hash inside the edge) represents
them. Equal edges have equal anchors wherever they occur. Pieces are counted
by a shuffle; where one anchor has several different pieces, only those are
split into single edges and counted again. Repeated pieces are joined back to
their source coordinates, where pieces that every copy continues the same way
are compacted into one path.

No row is dropped: a piece shared by most documents is combined before the
shuffle, and the joins that lead back to documents can be split at hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.hashing import longs, prefix_sums, run_hashes, slices, texts, word_bounds, word_hashes
from logscope.workspace import Scratch

ANCHOR_WORDS = 10


def _edges(text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Of one text: prefix sums of its word hashes; anchor hash and anchor position of each edge."""
    words = word_hashes(text)
    if len(words) < window:
        return None
    sums = prefix_sums(words)
    short = min(ANCHOR_WORDS, window)
    first = np.arange(len(words) - short + 1)
    runs = run_hashes(sums, first, first + short)
    at = np.lib.stride_tricks.sliding_window_view(runs, window - short + 1).argmin(axis=1)
    at += np.arange(len(at))
    return sums, runs[at], at


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keys = batch.column("row_key").to_numpy(zero_copy_only=False)
        rows: list[list[np.ndarray]] = [[np.empty(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64, np.uint64)]]
        for key, text in zip(keys, texts(batch, "text"), strict=True):
            if (found := _edges(text, window)) is None:
                continue
            sums, anchor, at = found
            start = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            end = np.concatenate([start[1:], [len(at)]])
            content = run_hashes(sums, start, end + window - 1)
            follows = np.concatenate([content[1:] >> np.uint64(33), np.zeros(1, np.uint64)])
            rows.append([np.full(len(start), key), anchor[start], content, start, end - start, follows])
        key, anchor, content, start, edges, follows = map(np.concatenate, zip(*rows, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(key), longs(anchor), longs(content), pa.array(start.astype(np.int32)), pa.array(edges.astype(np.int32)), pa.array(follows.astype(np.int32))],
            ["row_key", "anchor", "content", "start", "edges", "follows"],
        )


def _single_edges(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows: list[list[np.ndarray]] = [[np.empty(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64)]]
        wanted = batch.column("pieces").to_pylist()
        keys = batch.column("row_key").to_numpy(zero_copy_only=False)
        for key, text, pieces in zip(keys, texts(batch, "text"), wanted, strict=True):
            sums, anchor, _ = _edges(text, window)
            start, edges, copies = np.array([(p["start"], p["edges"], p["copies"]) for p in pieces], np.int64).T
            at = np.repeat(start - np.cumsum(edges) + edges, edges) + np.arange(edges.sum())
            rows.append([np.full(len(at), key), anchor[at], run_hashes(sums, at, at + window), at, np.repeat(copies, edges)])
        key, anchor, content, start, copies = map(np.concatenate, zip(*rows, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(key), longs(anchor), longs(content), pa.array(start.astype(np.int32)), pa.array(copies)],
            ["row_key", "anchor", "content", "start", "copies"],
        )


def _with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The text and a key of id and text; rows that repeat exactly share the key, and so their spans."""
    return docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(text_col).alias("text"))


def repeated_paths(docs: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Source coordinates of all repeated passages, one row per document that has any.

    Returns ``row_key long, paths array<struct<start int, words int, copies long>>``:
    each path covers ``words`` words from word ``start`` and is made of edges
    with ``copies`` occurrences. Paths may overlap. ``row_key`` is
    ``xxhash64(id, text)``.
    """
    scratch = Scratch(docs.sparkSession, "repeated-paths")
    keyed = _with_row_key(docs, id_col, text_col)
    pieces = scratch.save(
        "pieces",
        keyed.mapInArrow(lambda b: _pieces(b, window), "row_key long, anchor long, content long, start int, edges int, follows int"),
    )

    contents = pieces.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), (F.min("follows") == F.max("follows")).alias("one_way")
    )
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("variants"), F.sum("copies").alias("total"))
    shared = scratch.save(
        "shared",
        contents.join(anchors.where("total > 1"), "anchor").select("anchor", "content", "copies", "one_way", (F.col("variants") > 1).alias("mixed")),
    )
    found = scratch.save("found", pieces.join(shared, ["anchor", "content"]))
    scratch.drop("pieces")

    # one source of each different piece is enough, and a piece found once has no other
    sources = found.where("mixed and copies = 1").select("row_key", "start", "edges", "copies").unionByName(
        found.where("mixed and copies > 1")
        .groupBy("anchor", "content")
        .agg(F.min(F.struct("row_key", "start", "edges", "copies")).alias("s"))
        .select("s.*")
    )
    singles = scratch.save(
        "singles",
        keyed.join(sources.groupBy("row_key").agg(F.collect_list(F.struct("start", "edges", "copies")).alias("pieces")), "row_key").mapInArrow(lambda b: _single_edges(b, window), "row_key long, anchor long, content long, start int, copies long"),
    )
    again = singles.groupBy("anchor", "content").agg(F.sum("copies").alias("total")).where("total > 1")
    single_hits = singles.where("copies = 1").join(again, ["anchor", "content"]).select("row_key", "start", F.lit(1).alias("edges"), F.col("total").alias("copies"), F.lit(False).alias("one_way"))

    piece = F.struct("start", "edges", "copies", "one_way")
    hits = found.where("copies > 1").select("row_key", "start", "edges", "copies", "one_way").unionByName(single_hits)
    by_doc = hits.groupBy("row_key").agg(F.sort_array(F.collect_set(piece)).alias("hits"))
    paths = scratch.save("paths", by_doc.mapInArrow(lambda b: _compact(b, window), "row_key long, paths array<struct<start int, words int, copies long>>"))
    scratch.drop("shared", "found", "singles")
    return paths


def _compact(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Join pieces that follow each other in all their copies into one path."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("copies", pa.int64())]))
    for batch in slices(batches):
        out = []
        for hits in batch.column("hits"):
            h = hits.values
            start, edges, copies = (h.field(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("start", "edges", "copies"))
            one_way = h.field("one_way").to_numpy(zero_copy_only=False)
            goes_on = (start[1:] == start[:-1] + edges[:-1]) & (copies[1:] == copies[:-1]) & one_way[:-1]
            first = np.flatnonzero(np.concatenate([[True], ~goes_on]))
            last = np.concatenate([first[1:], [len(start)]]) - 1
            words = start[last] + edges[last] - start[first] + window - 1
            out.append([{"start": s, "words": w, "copies": c} for s, w, c in zip(start[first].tolist(), words.tolist(), copies[first].tolist(), strict=True)])
        yield pa.RecordBatch.from_arrays([batch.column("row_key"), pa.array(out, kind)], ["row_key", "paths"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        kept, total, removed = [], [], []
        paths = batch.column("paths")
        for i, text in enumerate(texts(batch, "text")):
            start, end = word_bounds(text)
            total.append(len(start))
            if not paths[i].is_valid:
                removed.append(0)
                kept.append(text.tobytes() if batch.column("text")[i].is_valid else None)
                continue
            p = paths[i].values
            first = p.field("start").to_numpy(zero_copy_only=False)
            marks = np.zeros(len(start) + 1, np.int64)
            np.add.at(marks, first, 1)
            np.add.at(marks, first + p.field("words").to_numpy(zero_copy_only=False), -1)
            gone = np.cumsum(marks)[:-1] > 0
            removed.append(int(gone.sum()))
            # a removed word goes with the white space after it
            until = np.concatenate([start[1:], [len(text)]])
            keep = np.ones(len(text) + 1, np.int64)
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, start[gone], 1)
            np.add.at(edges, until[gone], -1)
            keep = np.cumsum(edges)[:-1] == 0
            kept.append(text[keep].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("rest"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            ["rest", "text", "n_words", "n_removed"],
        )


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word covered by a run of ``window`` words that occurs more than once.

    Words are split at ASCII white space and compared exactly. Returns the
    input's columns with the text shortened, then ``n_words`` and ``n_removed``
    (words before, and words cut); input columns of these two names are
    replaced. White space around kept words stays as it was.

    Null texts stay null and empty texts empty, with no words. Each row is a
    document, so a repeated row repeats its text and loses it. Null or repeated
    ids are allowed. Texts shorter than ``window`` words stay whole.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    paths = repeated_paths(docs, window, id_col, text_col)
    rows = docs.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
        F.col(text_col).alias("text"),
        F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("rest"),
    ).join(paths, "row_key", "left").select("rest", "text", "paths")
    kind = rows.schema["rest"].dataType.simpleString()
    cut = rows.mapInArrow(_cut, f"rest {kind}, text string, n_words long, n_removed long")
    columns = {c: F.col(f"rest.c{i}").alias(c) for i, c in enumerate(others)} | {text_col: F.col("text").alias(text_col)}
    return cut.select(*[columns[c] for c in docs.columns if c in columns], "n_words", "n_removed")
