"""Landed search events: deduplication and the count/popular answers over them.

An event table has ``event_id, event_time, key, collector, arrived_at``; an
event may be delivered several times, each delivery a row. Deduplication keeps
the earliest delivery per ``event_id`` with a keyed aggregation, which combines
partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.times import SECONDS_PER_DAY, utc_date, utc_day_number
from logscope.operators.ranges import count_keys, popular_keys
from logscope.sources.events import floor_epoch_seconds

# An event is late when it lands more than this many seconds after it happened.
LATE_AFTER_SECONDS = 600


def earliest_delivery(*columns: str) -> F.Column:
    """Aggregate picking the delivery with the smallest ``arrived_at``.

    Among deliveries landing at the same instant the one with the fewest nulls
    wins, then the smallest values column by column (nulls last), so the choice is
    deterministic.
    """
    missing = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0)).alias("_missing")
    values = [v for c in columns for v in (F.col(c).isNull().alias(f"_{c}_missing"), F.col(c))]
    return F.min(F.struct(F.col("arrived_at"), missing, *values))


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: its earliest delivery, plus ``deliveries`` (all rows of the id)."""
    first = earliest_delivery("event_time", "key", "collector").alias("_first")
    grouped = events.groupBy("event_id").agg(first, F.count(F.lit(1)).alias("deliveries"))
    return grouped.select(
        "event_id",
        F.col("_first.event_time").alias("event_time"),
        F.col("_first.key").alias("key"),
        F.col("_first.collector").alias("collector"),
        F.col("_first.arrived_at").alias("arrived_at"),
        "deliveries",
    )


def event_log(events: DataFrame) -> DataFrame:
    """Deduplicated events with a time and a key, as ``(event_id, ts_sec, key)``."""
    kept = dedup_events(events).where(F.col("event_time").isNotNull() & F.col("key").isNotNull())
    return kept.select("event_id", floor_epoch_seconds("event_time").alias("ts_sec"), "key")


def lag_seconds(arrived: str = "arrived_at", happened: str = "event_time") -> F.Column:
    """Arrival lag in seconds as a double (microsecond precision)."""
    return (F.unix_micros(F.col(arrived)) - F.unix_micros(F.col(happened))) / 1_000_000


def events_count_keys(events: DataFrame, prefix: str) -> DataFrame:
    return count_keys(event_log(events), prefix)


def events_popular_keys(events: DataFrame, prefix: str, size: int | None) -> DataFrame:
    return popular_keys(event_log(events), prefix, size)


def events_by_collector(events: DataFrame) -> DataFrame:
    """``(collector, day, events, distinct_keys, late_events)`` per collector and UTC day."""
    kept = dedup_events(events).where(F.col("event_time").isNotNull())
    staged = kept.select(
        "collector",
        utc_date(floor_epoch_seconds("event_time")).alias("day"),
        "key",
        (lag_seconds() > LATE_AFTER_SECONDS).alias("_late"),
    )
    return staged.groupBy("collector", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("key").cast("long").alias("distinct_keys"),
        F.count(F.when(F.col("_late"), 1)).alias("late_events"),
    )


def late_deliveries(events: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """``(event_id, collector, event_time, arrived_at, lag_sec)`` of deliveries landing late."""
    timed = events.where(F.col("event_time").isNotNull())
    lag = lag_seconds()
    return timed.where(lag > after_seconds).select(
        "event_id", "collector", "event_time", "arrived_at", F.floor(lag).cast("long").alias("lag_sec")
    )


def report_corrections(events: DataFrame, size: int = 10) -> DataFrame:
    """Each day's list of most searched keys as published at midnight, against the list once late events had arrived.

    Returns ``day, key, published_rank, final_rank, published_hits, final_hits`` for
    every key on either list; a rank is null where the key is not on that list. An
    event counts once, from its first delivery. Both lists come from one
    aggregation, and only their first ``size`` keys of a day are ever ranked together.
    """
    kept = dedup_events(events).where(F.col("event_time").isNotNull() & F.col("key").isNotNull())
    seconds = floor_epoch_seconds("event_time")
    in_time = F.unix_micros("arrived_at") < (utc_day_number(seconds) + 1) * SECONDS_PER_DAY * 1_000_000
    hits = kept.groupBy(utc_date(seconds).alias("day"), "key").agg(F.count_if(in_time).alias("published_hits"), F.count(F.lit(1)).alias("final_hits"))
    listed = []
    for name in ("published", "final"):
        order = Window.partitionBy("day").orderBy(F.desc(f"{name}_hits"), "key")
        top = hits.where(F.col(f"{name}_hits") > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
        listed.append(top.select("day", "key", "published_hits", "final_hits", F.lit(name).alias("list"), "rank"))
    both = listed[0].unionByName(listed[1]).groupBy("day", "key", "published_hits", "final_hits")
    ranks = [F.max(F.when(F.col("list") == name, F.col("rank"))).alias(f"{name}_rank") for name in ("published", "final")]
    return both.agg(*ranks).select("day", "key", "published_rank", "final_rank", "published_hits", "final_hits")
