"""Reports over calendar periods: volumes, distinct keys, rankings and drill-downs.

Distinct counts are exact. Where a report needs distinct keys of coarse periods,
the log is first reduced to one row per ``(period, key)``; that reduction uses
partial aggregation before the shuffle, so a hot key or a busy day never lands
whole on one task. Tables indexed by days, hours or minutes of the log span are
bounded by the calendar, which is what makes their small global windows safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.times import (
    GRAINS,
    SECONDS_PER_MINUTE,
    next_period_start,
    period_start,
    utc_date,
    utc_day_number,
    utc_hour_of_day,
)
from logscope.operators.ranges import POPULAR_ORDER
from logscope.operators.ranking import effective_limit, rank_within, top_rows
from logscope.workspace import checkpoint_root


def _hits_and_distinct(df: DataFrame, group: list[str], key: str = "key") -> DataFrame:
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct(F.col(key)).cast("long").alias("distinct_keys")
    )


def distinct_keys_by_period(log: DataFrame, grain: str = "day", ts: str = "ts_sec", key: str = "key") -> DataFrame:
    """``(period_start, hits, distinct_keys)`` for every period of ``grain`` with events."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    staged = log.select(period_start(F.col(ts), grain).alias("period_start"), F.col(key).alias("key"))
    return _hits_and_distinct(staged, ["period_start"])


def period_rollup(log: DataFrame, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    """Hits and distinct keys per day, month, year and in total (``ROLLUP`` of year, month, day)."""
    date = utc_date(F.col(ts))
    per_day_key = log.groupBy(
        F.year(date).alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day"), F.col(key).alias("key")
    ).agg(F.count(F.lit(1)).alias("hits"))
    return per_day_key.rollup("year", "month", "day").agg(
        F.sum("hits").cast("long").alias("hits"), F.count_distinct("key").cast("long").alias("distinct_keys")
    )


def popular_by_period(
    log: DataFrame, grain: str, size: int | None, ts: str = "ts_sec", key: str = "key", out: str = "period_start"
) -> DataFrame:
    """``(out, rank, key, hits)``: the ``size`` most searched keys of every period of ``grain``."""
    hits = log.groupBy(period_start(F.col(ts), grain).alias(out), F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("hits")
    )
    ranked = rank_within(hits, [out], POPULAR_ORDER, effective_limit(size))
    return ranked.select(out, F.col("rank").cast("int"), "key", "hits")


def popular_by_day(log: DataFrame, size: int | None = 10, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    ranked = popular_by_period(log, "day", size, ts, key, "_start")
    return ranked.select(utc_date(F.col("_start")).alias("day"), "rank", "key", "hits")


def popular_by_hour(log: DataFrame, size: int | None = 3, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    return popular_by_period(log, "hour", size, ts, key, "hour_start")


def hits_by_minute(log: DataFrame, ts: str = "ts_sec") -> DataFrame:
    """``(minute_start, hits)`` for every minute from the first to the last event, empty ones as 0."""
    per_minute = log.groupBy(period_start(F.col(ts), "minute").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("hits")
    )
    span = per_minute.agg(F.min("minute_start"), F.max("minute_start")).first()
    if span[0] is None:
        return per_minute
    spark = log.sparkSession
    minutes = spark.range(span[0], span[1] + SECONDS_PER_MINUTE, SECONDS_PER_MINUTE).withColumnRenamed(
        "id", "minute_start"
    )
    filled = minutes.join(per_minute, "minute_start", "left")
    return filled.select("minute_start", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"))


def hits_by_hour_of_day(log: DataFrame, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    """``(hour_of_day, hits, distinct_keys, days)`` for all 24 UTC hours, empty ones as 0."""
    staged = log.select(
        utc_hour_of_day(F.col(ts)).alias("hour_of_day"), utc_day_number(F.col(ts)).alias("_day"), F.col(key).alias("key")
    )
    by_hour = staged.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("key").cast("long").alias("distinct_keys"),
        F.count_distinct("_day").cast("long").alias("days"),
    )
    hours = log.sparkSession.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    filled = hours.join(F.broadcast(by_hour), "hour_of_day", "left")
    return filled.select(
        "hour_of_day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("hits", "distinct_keys", "days")]
    )


def busiest_hours(log: DataFrame, n: int = 20, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    """``(rank, hour_start, hits, distinct_keys)`` of the ``n`` busiest hours, ties to the earlier hour."""
    staged = log.select(period_start(F.col(ts), "hour").alias("hour_start"), F.col(key).alias("key"))
    hourly = staged.groupBy("hour_start").agg(F.count(F.lit(1)).alias("hits"))
    top = top_rows(hourly, (("hits", False), ("hour_start", True)), n)
    keys = staged.join(F.broadcast(top.select("hour_start")), "hour_start").groupBy("hour_start").agg(
        F.count_distinct("key").cast("long").alias("distinct_keys")
    )
    return top.join(F.broadcast(keys), "hour_start").select(F.col("rank").cast("int"), "hour_start", "hits", "distinct_keys")


def drill_down_busiest(log: DataFrame, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    """``(step, grain, period_start, hits, distinct_keys)``: busiest year, then its busiest month, ... second.

    The log is reduced once to hits per second; the six choices are made on
    that table, and distinct keys are counted for the six chosen periods in
    one more pass.
    """
    spark = log.sparkSession
    per_second = log.groupBy(F.col(ts).alias("sec")).agg(F.count(F.lit(1)).alias("hits")).persist()
    try:
        chosen: list[tuple[int, str, int, int, int]] = []
        lo = hi = None
        for step, grain in enumerate(GRAINS, start=1):
            scope = per_second if lo is None else per_second.where((F.col("sec") >= lo) & (F.col("sec") < hi))
            best = (
                scope.groupBy(period_start(F.col("sec"), grain).alias("start"))
                .agg(F.sum("hits").alias("hits"))
                .orderBy(F.desc("hits"), F.asc("start"))
                .first()
            )
            if best is None:
                break
            lo = int(best["start"])
            hi = next_period_start(lo, grain)
            chosen.append((step, grain, lo, hi, int(best["hits"])))
    finally:
        per_second.unpersist()
    if not chosen:
        return spark.createDataFrame([], "step int, grain string, period_start long, hits long, distinct_keys long")
    steps = spark.createDataFrame(
        [(s, g, lo, hi, h) for s, g, lo, hi, h in chosen],
        "step int, grain string, period_start long, _end long, hits long",
    )
    # The chosen periods are nested, so one pass over the widest one suffices.
    widest_lo, widest_hi = chosen[0][2], chosen[0][3]
    inside = log.where((F.col(ts) >= widest_lo) & (F.col(ts) < widest_hi)).select(F.col(ts).alias("_ts"), F.col(key).alias("key"))
    flags = [
        F.max(F.when((F.col("_ts") >= lo) & (F.col("_ts") < hi), 1).otherwise(0)).alias(f"s{i}")
        for i, (_, _, lo, hi, _) in enumerate(chosen, start=1)
    ]
    per_key = inside.groupBy("key").agg(*flags)
    counts = per_key.agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(1, len(chosen) + 1)]).first()
    distinct = spark.createDataFrame(
        [(i, int(counts[f"s{i}"] or 0)) for i in range(1, len(chosen) + 1)], "step int, distinct_keys long"
    )
    return steps.join(distinct, "step").select("step", "grain", "period_start", "hits", "distinct_keys")


def key_first_last_seen(log: DataFrame, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    """``(key, first_ts, last_ts, hits, days)`` over the whole log."""
    per_day = log.groupBy(F.col(key).alias("key"), utc_day_number(F.col(ts)).alias("_day")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_hits")
    )
    return per_day.groupBy("key").agg(
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.sum("_hits").cast("long").alias("hits"),
        F.count(F.lit(1)).alias("days"),
    )


def new_keys_by_day(log: DataFrame, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    """``(day, new_keys, cumulative_keys, distinct_keys)`` for every date with events."""
    day_keys = log.groupBy(utc_day_number(F.col(ts)).alias("_day"), F.col(key).alias("key")).agg(F.lit(1).alias("_x"))
    firsts = day_keys.groupBy("key").agg(F.min("_day").alias("_day")).groupBy("_day").agg(
        F.count(F.lit(1)).alias("new_keys")
    )
    per_day = day_keys.groupBy("_day").agg(F.count(F.lit(1)).alias("distinct_keys"))
    joined = per_day.join(firsts, "_day", "left").withColumn("new_keys", F.coalesce("new_keys", F.lit(0)))
    # One row per calendar day of the span: a small, bounded window.
    running = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        F.col("new_keys").cast("long"),
        F.sum("new_keys").over(running).cast("long").alias("cumulative_keys"),
        F.col("distinct_keys").cast("long"),
    )


def distinct_keys_trailing(log: DataFrame, days: int = 7, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    """``(day, distinct_keys_<n>d, hits_<n>d)`` for every date of the span over the trailing ``days`` days.

    A key counts from each of its days until ``days`` days later, or until its
    next day if that comes first. Only these starts and ends are added up per
    date, and running sums over the calendar give the windows exactly.
    """
    day_keys = log.groupBy(utc_day_number(F.col(ts)).alias("_day"), F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("_hits")
    )
    # One row per day of a key: a small, bounded window.
    next_day = F.lead("_day").over(Window.partitionBy("key").orderBy("_day"))
    left = F.col("_day") + F.lit(days)

    def mark(day: Column, distinct: int, hits: Column) -> Column:
        return F.struct(day.alias("_target"), F.lit(distinct).alias("_distinct"), hits.alias("_hits"))

    marks = day_keys.withColumn("_next", next_day).select(
        F.inline(
            F.array(
                mark(F.col("_day"), 1, F.col("_hits")),
                mark(F.least(left, F.col("_next")), -1, F.lit(0).cast("long")),
                mark(left, 0, -F.col("_hits")),
            )
        )
    )
    checkpoint_root(log.sparkSession)
    changes = marks.groupBy("_target").agg(F.sum("_distinct").alias("_distinct"), F.sum("_hits").alias("_hits")).checkpoint()
    span = changes.agg(F.min("_target"), F.max("_target")).first()
    spark = log.sparkSession
    suffix = f"{days}d"
    if span[0] is None:
        return spark.createDataFrame([], f"day date, distinct_keys_{suffix} long, hits_{suffix} long")
    first, last = int(span[0]), int(span[1]) - days
    running = Window.orderBy("_target").rowsBetween(Window.unboundedPreceding, 0)
    calendar = spark.range(first, last + 1).withColumnRenamed("id", "_target")
    filled = calendar.join(changes, "_target", "left")
    return filled.select(
        F.date_from_unix_date(F.col("_target").cast("int")).alias("day"),
        F.coalesce(F.sum("_distinct").over(running), F.lit(0)).cast("long").alias(f"distinct_keys_{suffix}"),
        F.coalesce(F.sum("_hits").over(running), F.lit(0)).cast("long").alias(f"hits_{suffix}"),
    )


def trending_keys(log: DataFrame, size: int | None = 10, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    """``(day, rank, key, hits, prev_hits, rise)``: keys whose hits rose most over the day before."""
    day_hits = log.groupBy(utc_day_number(F.col(ts)).alias("_day"), F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("hits")
    )
    previous = day_hits.select((F.col("_day") + 1).alias("_day"), "key", F.col("hits").alias("prev_hits"))
    joined = day_hits.join(previous, ["_day", "key"], "left").withColumn(
        "prev_hits", F.coalesce("prev_hits", F.lit(0)).cast("long")
    )
    rising = joined.withColumn("rise", F.col("hits") - F.col("prev_hits")).where(F.col("rise") > 0)
    ranked = rank_within(rising, ["_day"], (("rise", False), ("hits", False), ("key", True)), effective_limit(size))
    return ranked.select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        F.col("rank").cast("int"),
        "key",
        "hits",
        "prev_hits",
        "rise",
    )


__all__ = [
    "busiest_hours",
    "distinct_keys_by_period",
    "distinct_keys_trailing",
    "drill_down_busiest",
    "hits_by_hour_of_day",
    "hits_by_minute",
    "key_first_last_seen",
    "new_keys_by_day",
    "period_rollup",
    "popular_by_day",
    "popular_by_hour",
    "popular_by_period",
    "trending_keys",
]


def key_retention(log: DataFrame, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    """How many of the keys first searched in one week are searched again in later weeks.

    Returns ``first_week, weeks_later, new_keys, keys, hits, share`` for each pair of
    weeks with such searches; weeks start on Monday. A key is a row per week that it
    was searched in, so a key that is searched all the time is no heavy group.
    """
    week = F.next_day(F.date_sub(utc_date(F.col(ts)), 7), "Mon")
    weeks = log.groupBy(F.col(key).alias("key"), week.alias("week")).agg(F.count(F.lit(1)).alias("hits"))
    since = weeks.withColumn("first_week", F.min("week").over(Window.partitionBy("key")))
    later = (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    pairs = since.groupBy("first_week", later).agg(F.count(F.lit(1)).alias("keys"), F.sum("hits").alias("hits"))
    # one row per week of the log from here on
    new = pairs.where("weeks_later = 0").select("first_week", F.col("keys").alias("new_keys"))
    shared = pairs.join(new, "first_week").withColumn("share", F.col("keys") / F.col("new_keys"))
    return shared.select("first_week", "weeks_later", "new_keys", "keys", "hits", "share")
