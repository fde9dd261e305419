"""Judging raw log lines: keep the good ones, quarantine or fail on the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.sources.raw_log import parse_log


def rejects(parsed: DataFrame) -> DataFrame:
    """Rejected rows of a :func:`parse_log` frame as ``(line_id, file_name, line, reason)``."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason")


def fail_on_rejects(parsed: DataFrame) -> DataFrame:
    """Pass valid rows through; the job fails on the first rejected line it meets."""
    message = F.concat(F.lit("rejected log line "), F.col("line_id").cast("string"), F.lit(": "), F.col("reason"))
    return parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message)))


def validate_log(lines: DataFrame, on_error: str = "reject") -> tuple[DataFrame, DataFrame]:
    """Split raw lines into ``(valid, rejected)`` frames.

    ``valid`` holds ``line_id, file_name, ts_sec, key`` (plus other input
    columns); ``rejected`` holds ``line_id, file_name, line, reason``. With
    ``on_error='fail'`` any rejected line fails the job that reads ``valid``.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    parsed = parse_log(lines)
    keep = [c for c in lines.columns if c != "line"] + ["ts_sec", "key"]
    if on_error == "fail":
        valid = fail_on_rejects(parsed).select(*keep)
    else:
        valid = parsed.where(F.col("reason").isNull()).select(*keep)
    return valid, rejects(parsed)


def write_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Write rejected lines as a Parquet quarantine table and return it read back."""
    rejected.write.mode("errorifexists").parquet(path)
    return rejected.sparkSession.read.parquet(path)
