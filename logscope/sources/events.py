"""Adapters from event tables to the canonical ``(ts_sec long, key string)`` frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def floor_epoch_seconds(ts_col: str) -> F.Column:
    """Whole epoch seconds of a timestamp, rounded down (also before 1970).

    ``unix_micros`` reads the stored instant, so the result does not depend on
    the session time zone.
    """
    return F.floor(F.unix_micros(F.col(ts_col)) / 1_000_000).cast("long")


def ntz_epoch_seconds(ts_col: str) -> F.Column:
    """Whole epoch seconds of a ``timestamp_ntz`` read as UTC wall time, rounded down.

    ``unix_timestamp`` reads an ntz value without the session zone but rounds
    toward zero, so a fractional time before 1970 is moved down one second.
    """
    ts = F.col(ts_col)
    whole = F.unix_timestamp(ts)
    seconds = F.date_part(F.lit("SECOND"), ts)
    fractional = seconds != F.floor(seconds)
    before_epoch = ts < F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(fractional & before_epoch, whole - 1).otherwise(whole).cast("long")


def shared_events_log(events: DataFrame) -> DataFrame:
    """Adapt the shared ``events`` table: key is ``event_type/user_id``.

    Rows with a null time, type or user are dropped; ``ts`` is a wall-clock
    ``timestamp_ntz`` read as UTC.
    """
    return events.where(
        F.col("ts").isNotNull() & F.col("event_type").isNotNull() & F.col("user_id").isNotNull()
    ).select(
        F.col("event_id").alias("seq"),
        ntz_epoch_seconds("ts").alias("ts_sec"),
        F.concat_ws("/", F.col("event_type"), F.col("user_id").cast("string")).alias("key"),
    )
