"""Joins of a large fact table to a lookup table, safe for small lookups and hot keys.

A lookup side is broadcast only after its rows and bytes have been measured and
found under a bound. Beyond that the join shuffles; keys that carry a large share of
the fact rows (found from a fixed-seed sample) are split off and joined through
a broadcast of just their lookup rows, so no reducer receives a hot key.
"""

from __future__ import annotations

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup table broadcast whole: rows and measured bytes.
BROADCAST_ROWS_MAX = 2_000_000
BROADCAST_BYTES_MAX = 128 * 1024 * 1024
# Planned (estimated) size under which a side is broadcast without measuring it.
PLANNED_BYTES_MAX = 8 * 1024 * 1024
# A key is hot when a sample suggests it holds at least this share of the fact rows.
HOT_KEY_SHARE = 0.002
# Sample of the fact side used to find hot keys.
HOT_KEY_SAMPLE_ROWS = 200_000
_SEED = 7


def planned_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes (no job is run), if available."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except (Py4JError, AttributeError):
        return None
    return size if isinstance(size, int) else int(size.toString())


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and the bytes of their string and binary values, 8 bytes per other value (one job)."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0))
        if isinstance(f.dataType, (T.StringType, T.BinaryType))
        else F.lit(8)
        for f in df.schema.fields
    ]
    measured = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(sum(sizes, F.lit(0)).cast("long")).alias("bytes")).first()
    return measured["rows"], measured["bytes"] or 0


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROWS_MAX, max_bytes: int = BROADCAST_BYTES_MAX
) -> tuple[DataFrame, bool]:
    """``(df, True)`` with a broadcast hint when ``df`` is measured to be small.

    A side whose planned size (the optimizer's estimate from file sizes, the
    same figure Spark's own broadcast threshold uses) is under
    ``PLANNED_BYTES_MAX`` is broadcast at once. Otherwise one distributed
    aggregation counts the rows and adds up the bytes of their string and
    binary values (8 bytes per other value); both must be under their bounds.
    """
    planned = planned_bytes(df)
    if planned is not None and 0 < planned <= PLANNED_BYTES_MAX:
        return F.broadcast(df), True
    rows, size = measured_size(df)
    small = rows <= max_rows and size <= max_bytes
    return (F.broadcast(df), True) if small else (df, False)


def hot_keys(fact: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys holding at least ``share`` of ``fact`` in a fixed-seed sample (at most 1/share keys)."""
    total = fact.count()
    if total == 0:
        return []
    fraction = min(1.0, HOT_KEY_SAMPLE_ROWS / total)
    sample = fact.select(key).where(F.col(key).isNotNull()).sample(False, fraction, _SEED)
    threshold = max(2.0, share * total * fraction)
    rows = sample.groupBy(key).count().where(F.col("count") >= threshold).collect()
    return [r[0] for r in rows]


def lookup_join(fact: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``fact`` to ``lookup`` on ``key`` (``inner`` or ``left``), keeping fact rows whole.

    ``lookup`` must hold each key at most once.
    """
    small, is_small = broadcast_if_small(lookup)
    if is_small:
        return fact.join(small, key, how)
    hot = hot_keys(fact, key)
    if not hot:
        return fact.join(lookup, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = fact.where(is_hot).join(F.broadcast(lookup.where(is_hot)), key, how)
    cold_part = fact.where(~is_hot | F.col(key).isNull()).join(lookup.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
