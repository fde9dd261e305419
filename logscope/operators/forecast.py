"""Next-day hourly search volume, for capacity planning.

The model is a robust seasonal baseline. For each hour of the target day it
takes the median volume at that hour on the same weekday over the history
window (the weekly and daily cycles), falling back to the median of the last
seven days when the log is shorter than a week. A trend factor, the median
daily total of the last seven days over that of the earlier days of the window
(kept within 0.5 to 2), carries growth or decline into the forecast. Medians
ignore one-off bursts. A band from the 10th to the 90th percentile of the same
hour over the window, scaled by the same factor, gives the expected spread.
Everything is a Spark aggregation over the hourly series, which has one row
per hour of the span whatever the size of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_day_number
from logscope.workspace import checkpoint_root

QUANTILE_ACCURACY = 10_000


def hourly_series(log: DataFrame, ts: str = "ts_sec") -> DataFrame:
    """``(hour_start, hits)`` for every hour from the first to the last event, empty hours as 0.

    The hourly sums are checkpointed, so the log is read once however often the series is used.
    """
    checkpoint_root(log.sparkSession)
    hourly = log.groupBy((F.col(ts) - F.pmod(F.col(ts), F.lit(SECONDS_PER_HOUR))).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("hits")
    ).checkpoint()
    span = hourly.agg(F.min("hour_start"), F.max("hour_start")).first()
    if span[0] is None:
        return hourly
    hours = log.sparkSession.range(span[0], span[1] + SECONDS_PER_HOUR, SECONDS_PER_HOUR).withColumnRenamed(
        "id", "hour_start"
    )
    filled = hours.join(hourly, "hour_start", "left")
    return filled.select("hour_start", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))


def hourly_volume_forecast(
    log: DataFrame, history_days: int = 28, as_of_day: int | None = None, ts: str = "ts_sec"
) -> DataFrame:
    """``(hour_start, hour_of_day, forecast_hits, low_hits, high_hits)`` for the day after ``as_of_day``.

    ``as_of_day`` is a UTC day number (days since 1970-01-01); by default the
    last day with events. Only days up to and including it are used.
    """
    series = hourly_series(log, ts).select(
        utc_day_number(F.col("hour_start")).alias("day"),
        (F.pmod(F.col("hour_start"), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int").alias("hour_of_day"),
        "hits",
    )
    if as_of_day is None:
        last = series.agg(F.max("day")).first()[0]
        if last is None:
            return log.sparkSession.createDataFrame(
                [], "hour_start long, hour_of_day int, forecast_hits double, low_hits double, high_hits double"
            )
        as_of_day = int(last)
    target = as_of_day + 1
    history = series.where((F.col("day") > as_of_day - history_days) & (F.col("day") <= as_of_day))
    same_weekday = history.where(F.pmod(F.lit(target) - F.col("day"), F.lit(7)) == 0)
    recent = history.where(F.col("day") > as_of_day - 7)
    weekly = same_weekday.groupBy("hour_of_day").agg(
        F.percentile_approx("hits", 0.5, QUANTILE_ACCURACY).alias("_weekly")
    )
    level = recent.groupBy("hour_of_day").agg(F.percentile_approx("hits", 0.5, QUANTILE_ACCURACY).alias("_level"))
    band = history.groupBy("hour_of_day").agg(
        F.percentile_approx("hits", [0.1, 0.9], QUANTILE_ACCURACY).alias("_band")
    )
    totals = history.groupBy("day").agg(F.sum("hits").alias("total"))
    medians = totals.agg(
        F.percentile_approx(F.when(F.col("day") > as_of_day - 7, F.col("total")), 0.5, QUANTILE_ACCURACY).alias("new"),
        F.percentile_approx(F.when(F.col("day") <= as_of_day - 7, F.col("total")), 0.5, QUANTILE_ACCURACY).alias("old"),
    ).first()
    trend = 1.0
    if medians["new"] and medians["old"]:
        trend = min(max(medians["new"] / medians["old"], 0.5), 2.0)
    hours = log.sparkSession.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    joined = hours.join(weekly, "hour_of_day", "left").join(level, "hour_of_day", "left").join(band, "hour_of_day", "left")
    factor = F.lit(trend)
    forecast = F.coalesce(F.col("_weekly"), F.col("_level"), F.lit(0)) * factor
    return joined.select(
        (F.lit(target * SECONDS_PER_DAY) + F.col("hour_of_day") * SECONDS_PER_HOUR).cast("long").alias("hour_start"),
        "hour_of_day",
        forecast.cast("double").alias("forecast_hits"),
        (F.coalesce(F.col("_band")[0], F.lit(0)) * factor).cast("double").alias("low_hits"),
        (F.coalesce(F.col("_band")[1], F.lit(0)) * factor).cast("double").alias("high_hits"),
    )
