"""Approximate answers with stated error bounds, for very large logs.

* Distinct keys use HyperLogLog++ (``approx_count_distinct``) with a 1% relative
  standard deviation: a few kilobytes of state per group.
* Quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna) with a rank
  error of at most ``1/accuracy`` of the group size.
* Heavy hitters use a Misra-Gries summary: each partition keeps at most ``k``
  counters (memory independent of the number of keys), the summaries are
  merged by a Spark aggregation, and every estimate undercounts by at most
  ``N / (k + 1)``.
* Sampling keeps each row independently by a hash of its id and a seed, so the
  sample is reproducible and does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.times import utc_date
from logscope.operators.events import lag_seconds
from logscope.operators.ranges import filter_range
from logscope.operators.ranking import top_rows

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_count_keys(log: DataFrame, prefix: str, key: str = "key") -> DataFrame:
    """One row ``approx_count``: estimated distinct keys in the period (0 when empty)."""
    rows = filter_range(log, prefix=prefix)
    return rows.agg(F.approx_count_distinct(F.col(key), DISTINCT_RSD).cast("long").alias("approx_count"))


def approx_distinct_keys_by_day(log: DataFrame, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    """``(day, hits, approx_distinct_keys)``: exact hits and estimated distinct keys per UTC day."""
    return log.groupBy(utc_date(F.col(ts)).alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.approx_count_distinct(F.col(key), DISTINCT_RSD).cast("long").alias("approx_distinct_keys"),
    )


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary of a ``key`` column with at most ``k`` counters."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["key"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"key": summary.index.astype(object), "count": summary.values.astype("int64")})

    return summarize


def heavy_hitters(
    log: DataFrame,
    prefix: str,
    phi: float = 0.001,
    eps: float | None = None,
    key: str = "key",
) -> DataFrame:
    """``(rank, key, approx_hits)`` of keys holding more than ``phi`` of the period's rows.

    Every key above ``phi * N`` is reported, none below ``(phi - eps) * N``,
    and each ``approx_hits`` is within ``eps * N`` of the exact hits. Memory
    per task is ``ceil(1 / eps)`` counters whatever the number of keys. By
    default ``eps`` is 0.0005, and half of ``phi`` where that is less.
    """
    eps = min(0.0005, phi / 2) if eps is None else eps
    if not 0 < eps <= phi:
        raise ValueError("need 0 < eps <= phi")
    k = math.ceil(1 / eps)
    rows = filter_range(log, prefix=prefix).select(F.col(key).alias("key"))
    n = rows.count()
    summaries = rows.mapInPandas(_misra_gries(k), "key string, count long")
    merged = summaries.groupBy("key").agg(F.sum("count").cast("long").alias("approx_hits"))
    reported = merged.where(F.col("approx_hits") > F.lit((phi - eps) * n))
    ranked = top_rows(reported, (("approx_hits", False), ("key", True)), -1)
    return ranked.select(F.col("rank").cast("int"), "key", "approx_hits")


def approx_hits_quantiles(log: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), key: str = "key") -> DataFrame:
    """``(q, hits_at_q, keys)``: approximate quantiles of hits per key, and the exact key count."""
    per_key = log.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias("hits"))
    summary = per_key.agg(
        F.percentile_approx("hits", list(qs), QUANTILE_ACCURACY).alias("_values"), F.count(F.lit(1)).alias("keys")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("v"))
    return summary.select(F.explode(pairs).alias("_p"), "keys").select(
        F.col("_p.q").alias("q"), F.col("_p.v").cast("long").alias("hits_at_q"), "keys"
    )


def approx_arrival_lag_quantiles(events: DataFrame, qs=(0.5, 0.95, 0.99)) -> DataFrame:
    """``(collector, q, lag_at_q, n)``: arrival-lag percentiles per collector, with exact counts."""
    timed = events.where(F.col("event_time").isNotNull()).select("collector", lag_seconds().alias("lag"))
    summary = timed.groupBy("collector").agg(
        F.percentile_approx("lag", list(qs), QUANTILE_ACCURACY).alias("_values"), F.count(F.lit(1)).alias("n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("v"))
    return summary.select("collector", F.explode(pairs).alias("_p"), "n").select(
        "collector", F.col("_p.q").alias("q"), F.col("_p.v").cast("double").alias("lag_at_q"), "n"
    )


def sample_rows(df: DataFrame, fraction: float, seed: int, id_col: str = "line_id") -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its id and ``seed``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be in [0, 1]")
    unit = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return df.where(unit < F.lit(fraction))
