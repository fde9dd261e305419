"""Spread rows over weighted shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime. The shards take turns, each claiming its best free slot, until
the table is full; a shard of weight two takes two turns for each of its
neighbour's one. A row's key is hashed to a slot. When a shard goes, its slots
are taken over by the others and few rows elsewhere move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Mapping[str, int], size: int = TABLE_SIZE) -> list[str]:
    """The shard of every slot. ``shards`` maps names to whole weights; ``size`` is prime and well above their sum."""
    if not shards or min(shards.values()) < 1:
        raise ValueError("shards need whole weights of one or more")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"table size {size} is not prime")
    state = {}
    for name in sorted(shards):
        digest = hashlib.sha256(name.encode()).digest()
        state[name] = [int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:16]) % (size - 1) + 1]
    table: list[str | None] = [None] * size
    left = size
    while left:
        for name, (slot, skip) in state.items():
            for _ in range(min(shards[name], left)):
                while table[slot] is not None:
                    slot = (slot + skip) % size
                table[slot] = name
                left -= 1
            state[name][0] = slot
    return table


def place(df: DataFrame, key_col: str, shards: Mapping[str, int], size: int = TABLE_SIZE) -> DataFrame:
    """All input columns, then ``slot int`` and ``shard string``; input columns of these names are replaced.

    Equal keys share a shard. Rows with a null key have nothing in common, so
    they are spread by all their columns. The table has ``size`` rows whatever
    the input, and is broadcast.
    """
    spark = df.sparkSession
    names = F.split(F.lit("\n".join(lookup_table(shards, size))), "\n")
    table = spark.range(1).select(F.posexplode(names).alias("slot", "shard"))
    key = F.when(F.col(key_col).isNull(), F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in df.columns])).otherwise(F.xxhash64(key_col))
    others = [c for c in df.columns if c not in ("slot", "shard")]
    placed = df.select(*[F.col(f"`{c}`") for c in others], F.pmod(key, F.lit(size)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(*[F.col(f"`{c}`") for c in others], "slot", "shard")
