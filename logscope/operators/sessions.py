"""Search sessions: runs of searches for one key without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.times import utc_day_number


def _merged(spans: DataFrame, groups: list[str], gap: int) -> DataFrame:
    """Join spans ``(session_start, session_end, hits)`` of a group that lie at most ``gap`` seconds apart."""
    order = Window.partitionBy(*groups).orderBy("session_start")
    pause = F.col("session_start") - F.lag("session_end").over(order)
    marked = spans.withColumn("opens", F.coalesce((pause > gap).cast("int"), F.lit(1)))
    numbered = marked.withColumn("session", F.sum("opens").over(order))
    return numbered.groupBy(*groups, "session").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("hits").alias("hits")).drop("session")


def key_sessions(log: DataFrame, gap: int = 1_800, ts: str = "ts_sec", key: str = "key") -> DataFrame:
    """``(key, session_start, session_end, length_sec, hits)``: searches of a key with pauses of at most ``gap`` seconds.

    Searches in the same second are added up first. Sessions are found within each
    day, then those that meet across midnight are joined. So however often a key is
    searched, one task orders at most 86,400 seconds of it, and later at most
    ``86,400 / gap`` sessions for each day of the log.
    """
    seconds = log.groupBy(F.col(key).alias("key"), F.col(ts).alias("session_start")).agg(F.count(F.lit(1)).alias("hits"))
    spans = seconds.withColumn("session_end", F.col("session_start")).withColumn("day", utc_day_number(F.col("session_start")))
    sessions = _merged(_merged(spans, ["key", "day"], gap).drop("day"), ["key"], gap)
    return sessions.select("key", "session_start", "session_end", (F.col("session_end") - F.col("session_start")).alias("length_sec"), "hits")
