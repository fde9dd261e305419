"""Near-duplicate documents: MinHash bands, odd sketches, and a check on full shingle sets.

A document is its set of word shingles. Documents with equal sets form a class
and go on as one. MinHash samples of each class are cut into bands, and classes
that share a band meet in a bucket. Each class also folds its samples into an
odd sketch, a bitmap in which every sample flips one bit: the number of bits in
which two bitmaps differ tells their similarity, most precisely when it is
high. Sketches chain the classes of a bucket into clusters that hold every
possible link. The links themselves are decided on the full sets, which travel
once to their cluster.

At the default similarity of 0.75 a linked pair shares no band with
probability 5e-6, and its sketches look too different with a smaller one.
Buckets and clusters of any size are cut into blocks, each pair of blocks is a
task of bounded size, and only a chain of links leaves it, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.components import connected_components
from logscope.llm.hashing import longs, mix, prefix_sums, run_hashes, slices, texts, word_hashes
from logscope.workspace import Scratch

BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
SKETCH_SLACK = 0.3  # clusters take pairs whose estimate is this much below the wanted similarity
BUCKET_BLOCK = 1024  # classes compared at once
CLUSTER_BLOCK = 1_000_000  # shingles compared at once
FILTER_BITS = 1 << 26  # 8 MB sent to each executor: spares most texts that no cluster needs; a full one only spares none
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 31, (SAMPLES, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, (SAMPLES, 1)).astype(np.uint32)
_PLACES = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)


def shingle_set(text: np.ndarray, shingle: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``shingle`` words, A to Z folded; a shorter text is one run."""
    words = word_hashes(text, lower=True)
    if not len(words):
        return words
    size = min(shingle, len(words))
    start = np.arange(len(words) - size + 1)
    return np.unique(run_hashes(prefix_sums(words), start, start + size))


def _samples(found: np.ndarray) -> np.ndarray:
    """MinHash samples of a set."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, ((short[None, i : i + 2048] ^ _MASKS) * _FACTORS).min(axis=1), out=least)
    return least


def _odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Each numbered sample flips one bit of the bitmap."""
    place = mix(samples | _PLACES) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(place.astype(np.int64), minlength=SKETCH_BITS) & 1).view(np.uint64)


def _most_bits(similarity: float) -> int:
    """Differing bits expected at a similarity."""
    return int(SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def _describe(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        size, node, sketches, bands = [], [], [], []
        for text in texts(batch, "text"):
            found = shingle_set(text, shingle)
            size.append(len(found))
            node.append(mix(found.sum(dtype=np.uint64)[None] ^ mix(np.bitwise_xor.reduce(found)[None]))[0] if len(found) else np.uint64(0))
            if len(found):
                samples = _samples(found).astype(np.uint64)
                sketches.append(_odd_sketch(samples))
                rows = samples.reshape(BANDS, ROWS)
                key = np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS):
                    key = mix(key ^ mix(rows[:, i] + np.uint64(i)))
                bands.append(key)
            else:
                sketches.append(np.zeros(SKETCH_BITS // 64, np.uint64))
                bands.append(np.zeros(BANDS, np.uint64))
        n = len(size)
        offsets = lambda width: pa.array(np.arange(n + 1, dtype=np.int32) * width)
        flat = lambda parts: longs(np.concatenate(parts)) if parts else pa.array([], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_key"), batch.column("id"), pa.array(size, pa.int64()), longs(np.array(node, np.uint64)), pa.ListArray.from_arrays(offsets(SKETCH_BITS // 64), flat(sketches)), pa.ListArray.from_arrays(offsets(BANDS), flat(bands))],
            ["row_key", "id", "n_shingles", "node", "sketch", "bands"],
        )


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of sorted rows, with the offsets where each group starts; a group may span batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        cols = [held.column(k).to_numpy() for k in keys]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in cols], axis=0)) + 1
        if len(new):
            yield held.slice(0, new[-1]).combine_chunks(), np.concatenate([[0], new])
            held = held.slice(new[-1])
    if held is not None and len(held):
        yield held.combine_chunks(), np.array([0, len(held)])


def _chain(near, n: int) -> list[tuple[int, int]]:
    """Links that join whatever ``near(i, rest)`` says belongs together; each of ``n`` items is asked once."""
    rest, links = np.arange(n), []
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = near(i, rest)
            found = rest[hit].tolist()
            if found:
                links += [(i, j) for j in found]
                queue += found
                rest = rest[~hit]
    return links


def _edge_batch(a: list, b: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _sketch_links(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    for table, at in _runs(batches, ["bucket", "i", "j"]):
        node = table.column("node").to_numpy()
        bits = np.concatenate([c.flatten().to_numpy() for c in table.column("sketch").chunks]).view(np.uint64).reshape(len(node), -1)
        size = np.diff(at)
        first = np.repeat(at[:-1], size)
        near = np.bitwise_count(bits ^ bits[first]).sum(axis=1) <= limit
        easy = np.logical_and.reduceat(near, at[:-1]) | (size <= 2)
        take = np.repeat(easy, size) & near & (node != node[first])
        a, b = node[first[take]].tolist(), node[take].tolist()
        for g in np.flatnonzero(~easy):
            group, mine = bits[at[g] : at[g + 1]], node[at[g] : at[g + 1]]
            for i, j in _chain(lambda i, rest, group=group: np.bitwise_count(group[rest] ^ group[i]).sum(axis=1) <= limit, len(group)):
                a.append(int(mine[i]))
                b.append(int(mine[j]))
        yield _edge_batch(a, b)


def _key_filter(wanted: DataFrame) -> np.ndarray:
    """A bitmap in which every ``row_key`` of ``wanted`` has its bit set; its size is fixed, others may hit too."""
    place = F.pmod("row_key", F.lit(FILTER_BITS)) + 1  # bitmap functions count from 1
    found = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in found.collect():
        bitmap[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def _sets(batches: Iterator[pa.RecordBatch], shingle: int, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        place = batch.column("row_key").to_numpy() % FILTER_BITS
        batch = batch.filter(pa.array((bitmap[place >> 3] >> (place & 7)) & 1 == 1))
        found = [shingle_set(t, shingle) for t in texts(batch, "text")]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(offsets), longs(np.concatenate(found)) if found else pa.array([], pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("row_key"), sets], ["row_key", "shingles"])


def _set_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table, at in _runs(batches, ["cluster", "i", "j"]):
        node = table.column("node").to_numpy()
        sets = table.column("shingles")
        a, b = [], []
        for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if end - start == 1:
                continue
            part = sets.slice(start, end - start)
            size = np.array([len(x) for x in part], np.int64)
            _, word = np.unique(np.concatenate([c.flatten().to_numpy() for c in part.chunks]), return_inverse=True)
            begin = np.concatenate([[0], np.cumsum(size)])
            mark = np.zeros(int(word.max()) + 1, np.int32)

            def near(i: int, rest: np.ndarray) -> np.ndarray:
                own = word[begin[i] : begin[i + 1]]
                mark[own] = 1
                offset = np.concatenate([[0], np.cumsum(size[rest])])
                at_rest = np.repeat(begin[rest] - offset[:-1], size[rest]) + np.arange(offset[-1])
                shared = np.add.reduceat(mark[word[at_rest]], offset[:-1])
                mark[own] = 0
                return 100 * shared >= percent * (size[i] + size[rest] - shared)

            for i, j in _chain(near, end - start):
                a.append(int(node[start + i]))
                b.append(int(node[start + j]))
        yield _edge_batch(a, b)


def _block_pairs(df: DataFrame, key: str) -> DataFrame:
    """Rows of a group of ``blocks`` blocks, repeated so that each two blocks meet under one ``(key, i, j)``."""
    mine = F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.expr("sequence(0, int(blocks) - 1)")))
    paired = df.withColumn("mine", mine).withColumn("other", other).where("blocks = 1 or mine <> other")
    out = paired.withColumn("i", F.least("mine", "other")).withColumn("j", F.greatest("mine", "other")).drop("mine", "other", "blocks")
    return out.repartition(key, "i", "j").sortWithinPartitions(key, "i", "j")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by shingle sets that share at least ``percent`` percent of their union.

    Words are split at ASCII white space with A to Z folded. Returns one row per
    input row: the id, ``n_shingles long`` (size of its set), ``component_id``
    (least id that can be reached over links) and ``kept boolean`` (whether that
    is its own id).

    A text with fewer words than ``shingle`` is one shingle. Null, empty and
    blank texts have no shingles, are linked with nothing and are kept. Rows
    that repeat an id with the same text are one document and share its fate. A
    null id counts as greater than all others.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    id_type = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = scratch.save(
        "described",
        keyed.mapInArrow(lambda b: _describe(b, shingle), f"row_key long, id {id_type}, n_shingles long, node long, sketch array<long>, bands array<long>"),
    )
    classes = scratch.save(
        "classes",
        described.where("n_shingles > 0").groupBy("node").agg(F.min(F.struct("row_key", "n_shingles", "sketch", "bands")).alias("c")).select("node", "c.*"),
    )

    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = buckets.join(crowded, "bucket").select("bucket", "node", F.ceil(F.col("size") / BUCKET_BLOCK).alias("blocks"))
    sketched = members.join(classes.select("node", "sketch"), "node")
    limit = _most_bits(percent / 100 - SKETCH_SLACK)
    likely = _block_pairs(sketched, "bucket").mapInArrow(lambda b: _sketch_links(b, limit), "a long, b long")
    clusters = connected_components(likely, scratch, "clusters").withColumnRenamed("component", "cluster")

    placed = clusters.join(classes.select("node", "row_key", "n_shingles"), "node")
    volume = placed.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / CLUSTER_BLOCK).alias("blocks"))
    wanted = scratch.save("wanted", placed.join(volume, "cluster").select("row_key", "node", "cluster", "blocks"))
    bitmap = _key_filter(wanted)
    sets = keyed.select("row_key", "text").mapInArrow(lambda b: _sets(b, shingle, bitmap), "row_key long, shingles array<long>")
    links = _block_pairs(sets.join(wanted, "row_key").drop("row_key"), "cluster").mapInArrow(lambda b: _set_links(b, percent), "a long, b long")
    groups = connected_components(links, scratch, "groups")

    labelled = described.where("n_shingles > 0").join(groups, "node", "left").select("id", "node", F.coalesce("component", "node").alias("component"))
    heads = labelled.groupBy("component").agg(F.min("id").alias("component_id"), F.count("*").alias("rows"))
    heads = scratch.save("heads", labelled.select("node", "component").distinct().join(heads.where("rows > 1"), "component").select("node", "component_id"))
    out = described.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(heads, "node", "left")
    first = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", first.alias("component_id"), F.col("id").eqNullSafe(first).alias("kept"))


def keep_one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input with one row of every group of near-duplicates, the one with the least id (null first).

    Rows of one id with different texts count as different documents; of rows
    equal in id and text one stays. Texts without words stay.
    """
    marked = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")).alias("document"), F.col(text_col).alias("text"))
    groups = near_duplicates(marked, shingle, percent, "document", "text")
    kept = groups.where("kept").select("document.id", "document.text_hash").distinct()
    kept = kept.select(F.xxhash64("id", "text_hash").alias("row_key"))
    keyed = docs.select(F.xxhash64(F.col(id_col), F.xxhash64(text_col)).alias("row_key"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    # the kept keys grow with the corpus, so they are never broadcast
    one = keyed.join(kept.hint("merge"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return one.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])
