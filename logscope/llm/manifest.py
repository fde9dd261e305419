"""A tamper-evident manifest of a dataset: a Merkle tree over its rows, kept as an append-only log.

Rows are sealed by a digest each. In every group of rows (a language, say) runs of
eight digests are sealed together, level by level, up to one digest for the group;
the groups' digests are sealed the same way into one for the whole dataset.

The log holds nodes in the order in which they are complete, children before their
parent. Where a node stands follows from the sizes of the subtrees before it, so
proofs find siblings by arithmetic. Builders work on aligned blocks of 512 leaves
and never wait for each other: a block's nodes are one entry of the log, and the
top nodes of all blocks are the leaves of the log's next part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.operators.joins import broadcast_if_small
from logscope.operators.ranking import positions
from logscope.workspace import Scratch

FANOUT = 8
LEVELS = 3  # levels that one builder adds to its leaves
BLOCK = FANOUT**LEVELS
HEX = 64  # characters of a digest


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def seal(digests: Sequence[str]) -> str:
    """One digest for several, taken as text."""
    return sha256("".join(digests).encode()).hexdigest()


def append(leaves: Sequence[str], levels: int) -> list[str]:
    """The log of one block: every node as soon as its last child is there, the top node last."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels)]
    for i, node in enumerate(leaves):
        for level in range(levels + 1):
            log.append(node)
            if level == levels:
                break
            waiting[level].append(node)
            if len(waiting[level]) < FANOUT and i + 1 < len(leaves):
                break
            node, waiting[level] = seal(waiting[level]), []
    return log


def place_of(level: int, index: int, leaves: int) -> int:
    """Where a node stands in the log of a block: after its last leaf, all that was complete before that, and its own descendants."""
    last = min((index + 1) * FANOUT**level, leaves) - 1
    return sum(last // FANOUT**k for k in range(LEVELS)) + level


def siblings(log: Sequence[str], leaves: int, index: int) -> str:
    """Digests that lead from a leaf of a block to its top node, level by level, from left to right."""
    found, level = [], 0
    while leaves > FANOUT**level:
        width = -(-leaves // FANOUT**level)
        start = index - index % FANOUT
        found += [log[place_of(level, i, leaves)] for i in range(start, min(start + FANOUT, width)) if i != index]
        index, level = index // FANOUT, level + 1
    return "".join(found)


def fold(digest: str, proof: str, index: int, leaves: int) -> tuple[str, str]:
    """The top node that follows from a tree's leaf and its proof, and what is left of the proof."""
    while leaves > 1:
        before = index % FANOUT
        others = min(FANOUT, leaves - index + before) - 1
        run, proof = proof[: HEX * others], proof[HEX * others :]
        digest = seal([run[: HEX * before], digest, run[HEX * before :]])
        index, leaves = index // FANOUT, -(-leaves // FANOUT)
    return digest, proof


def _build(block: pa.Table) -> pa.Table:
    block = block.sort_by("at")
    first = block.slice(0, 1).to_pylist()[0]
    levels = next(k for k in range(LEVELS + 1) if k == LEVELS or FANOUT**k >= first["leaves"])
    log = append(block.column("digest").to_pylist(), levels)
    row = {"tree": first["tree"], "at": first["block"], "leaves": -(-first["leaves"] // BLOCK), "held": len(block), "log": "".join(log), "digest": log[-1]}
    return pa.Table.from_pylist([row])


def write_log(nodes: DataFrame, largest: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """The log over ``nodes``, the leaves of one or more trees: ``tree, at, digest, leaves``, all numbers long.

    ``leaves`` is the size of the tree, ``largest`` that of the largest one. Each part
    of the log has a row per block: ``tree, at`` (the block's number), ``held`` (its
    leaves), ``log`` and ``digest`` (its top node). The last part has one block per tree.
    """
    parts: list[DataFrame] = []
    while not parts or largest > 1:
        blocks = nodes.select("tree", "at", "digest", "leaves", F.floor(F.col("at") / BLOCK).alias("block")).groupBy("tree", "block")
        parts.append(scratch.save(f"{name}-{len(parts)}", blocks.applyInArrow(_build, "tree long, at long, leaves long, held long, log string, digest string")))
        nodes, largest = parts[-1], -(-largest // BLOCK)
    return parts


def _prove(batches: Iterator[pa.RecordBatch], columns: Sequence[str], trees: int) -> Iterator[pa.RecordBatch]:
    """``columns`` of each leaf, with its siblings in its block followed by the proof of the block's top node.

    Rows come block by block, each block's log before its leaves. A digest
    ``received`` for a leaf is followed up to the top of all ``trees``.
    """
    log, held, top, above = [""], 0, "", ""
    for batch in batches:
        for part in (batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)):
            leaves, tops, proofs = [], [], []
            for i, (at, block) in enumerate(zip(part.column("at").to_pylist(), part.column("block_log").to_pylist(), strict=True)):
                if block is None:
                    leaves.append(i)
                    tops.append(top)
                    proofs.append(siblings(log, held, at % BLOCK) + above)
                else:
                    log = [block[k : k + HEX] for k in range(0, len(block), HEX)]
                    held, top, above = (part.column(c)[i].as_py() for c in ("block_held", "block_top", "block_proof"))
            found = part.take(pa.array(leaves, pa.int64())).select(columns)
            made = {"top": tops, "proof": proofs}
            if "received" in columns:
                made["folded"] = []
                for row, proof in zip(found.select(["received", "at", "leaves", "tree"]).to_pylist(), proofs, strict=True):
                    subroot, rest = fold(row["received"], proof, row["at"], row["leaves"])
                    made["folded"].append(fold(subroot, rest, row["tree"], trees)[0])
            yield pa.RecordBatch.from_arrays([*found.columns, *(pa.array(v, pa.string()) for v in made.values())], [*columns, *made])


def read_proofs(nodes: DataFrame, parts: Sequence[DataFrame], above: DataFrame | None = None, trees: int = 1) -> DataFrame:
    """``nodes`` (``tree, at`` and more) with ``top``, the digest of their tree, and ``proof``.

    A proof holds all siblings from the leaf up to the top, then what ``above(tree, proof)`` has for the tree.
    Nodes with ``received`` and ``leaves`` also get ``folded``: the digest over all ``trees`` that follows
    from the received one. One Python step does both, so the long proofs are not handed from worker to worker.
    """
    tops = parts[-1].select("tree", "at", "held", "log", F.col("digest").alias("top"))
    tops = tops.withColumn("proof", F.lit("")) if above is None else tops.join(above, "tree")
    for part in [*reversed(parts[:-1]), None]:
        below = nodes if part is None else part.select("tree", "at", "held", "log")
        made = ["top", "proof", "folded"] if "received" in below.columns else ["top", "proof"]
        schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in below.schema] + [f"{c} string" for c in made])
        blocks = tops.select("tree", F.col("at").alias("block"), *[F.col(c).alias(f"block_{c}") for c in ("held", "log", "top", "proof")])
        both = below.withColumn("block", F.floor(F.col("at") / BLOCK)).unionByName(blocks, allowMissingColumns=True)
        in_turn = both.repartition("tree", "block").sortWithinPartitions("tree", "block", F.col("block_log").isNull())
        tops = in_turn.mapInArrow(lambda batches, columns=below.columns: _prove(batches, columns, trees), schema)
    return tops


def check_rows(rows: DataFrame, columns: Sequence[str], received: Sequence[str], group_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Seal a dataset, and check each row as it was received against the seal.

    ``columns`` name the values that are sealed; ``received`` names, in the same
    order, the columns that hold them as they came back. Groups are ordered by
    ``group_col`` and rows within them by ``id_col``, nulls first; rows with equal
    ids are ordered by their digests.

    Returns ``id_col, leaf, subroot, root`` (digests of the row, its group and the
    dataset), ``proof`` (the digests of all siblings from the leaf up to the root,
    joined) and ``folded_root``, which equals ``root`` if the received row is
    unchanged. Null and empty texts are told apart. Repeated rows are leaves of
    their own; an empty table gives no rows. Other columns do not matter.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    digests = rows.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(id_col).isNotNull().alias("has_id"), F.col(group_col).isNotNull().alias("has_group"),
        leaf_digest(*map(F.col, columns)).alias("leaf"), leaf_digest(*map(F.col, received)).alias("received"),
    )
    placed = positions(digests, [(c, True) for c in ("has_group", "group", "has_id", "id", "leaf", "received")], "place")
    groups = placed.groupBy("group").agg(F.count("*").alias("leaves"), F.min("place").alias("start"))
    trees = scratch.save("groups", positions(groups, [("start", True)], "tree"))
    sizes = trees.agg(F.count("*").alias("trees"), F.coalesce(F.max("leaves"), F.lit(0)).alias("largest")).first()
    known, _ = broadcast_if_small(trees.withColumnRenamed("group", "of"))
    leaves = placed.join(known, F.col("group").eqNullSafe(F.col("of"))).select("tree", (F.col("place") - F.col("start")).alias("at"), "leaves", "id", "leaf", "received")
    leaves = scratch.save("leaves", leaves)

    parts = write_log(leaves.withColumnRenamed("leaf", "digest"), sizes["largest"], scratch, "log")
    tops = parts[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "digest", F.lit(sizes["trees"]).cast("long").alias("leaves"))
    upper = read_proofs(tops, write_log(tops, sizes["trees"], scratch, "upper"))
    root = upper.select("top").first()
    proved = read_proofs(leaves, parts, upper.select(F.col("at").alias("tree"), "proof"), sizes["trees"])
    sealed = F.lit(root and root["top"]).cast("string").alias("root")
    return proved.select(F.col("id").alias(id_col), "leaf", F.col("top").alias("subroot"), sealed, "proof", F.col("folded").alias("folded_root"))
