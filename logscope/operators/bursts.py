"""Bursts: hours in which a key is searched far more than its own history predicts.

For each key the baseline is learned from all its hours in the span of its
source, empty hours counting as zero, leaving out the hour being judged. An
hour is a burst when its hits reach ``min_hits``, are at least ``min_ratio``
times the baseline mean, and lie at least ``min_score`` deviations above it.
The deviation is floored by the Poisson spread ``sqrt(mean)`` so rare keys do
not flag on noise. Hourly counts come from one keyed aggregation; the per-key
statistics from a window over a key's hours, whose number the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.times import SECONDS_PER_HOUR


def key_bursts(
    events: DataFrame,
    min_hits: int = 5,
    min_ratio: float = 5.0,
    min_score: float = 5.0,
    ts: str = "ts_sec",
    key: str = "key",
    source: str = "source",
) -> DataFrame:
    """``(source, key, hour_start, hits, baseline_mean, baseline_std, score)`` for burst hours."""
    hour = (F.col(ts) - F.pmod(F.col(ts), F.lit(SECONDS_PER_HOUR))).alias("hour_start")
    hourly = events.groupBy(F.col(source).alias("source"), F.col(key).alias("key"), hour).agg(
        F.count(F.lit(1)).alias("hits")
    )
    spans = hourly.groupBy("source").agg(
        ((F.max("hour_start") - F.min("hour_start")) / SECONDS_PER_HOUR + 1).alias("_hours")
    )
    per_key = Window.partitionBy("source", "key")
    stats = hourly.join(F.broadcast(spans), "source").select(
        "source",
        "key",
        "hour_start",
        "hits",
        "_hours",
        F.sum("hits").over(per_key).alias("_sum"),
        F.sum(F.col("hits") * F.col("hits")).over(per_key).alias("_sumsq"),
    )
    others = F.greatest(F.col("_hours") - 1, F.lit(1.0))
    mean = (F.col("_sum") - F.col("hits")) / others
    var = F.greatest((F.col("_sumsq") - F.col("hits") * F.col("hits")) / others - mean * mean, F.lit(0.0))
    spread = F.greatest(F.sqrt(var), F.sqrt(mean), F.lit(1.0))
    scored = stats.select(
        "source",
        "key",
        "hour_start",
        "hits",
        mean.alias("baseline_mean"),
        F.sqrt(var).alias("baseline_std"),
        ((F.col("hits") - mean) / spread).alias("score"),
    )
    return scored.where(
        (F.col("hits") >= min_hits)
        & (F.col("hits") >= F.col("baseline_mean") * min_ratio)
        & (F.col("score") >= min_score)
    )
