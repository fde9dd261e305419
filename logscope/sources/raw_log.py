"""Raw query-log lines: reading, splitting and lenient time parsing.

A raw log is headerless text, one ``time<TAB>key`` event per line. Lines are
kept as bytes until they are checked, so undecodable lines can be reported
rather than silently replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.functions.parsing import (
    key_field,
    line_text,
    time_field,
    with_fenced_columns,
    with_lenient_epoch_seconds,
)

REJECT_REASONS = ("bad_utf8", "missing_key", "bad_time")


def _numbered_lines(files: DataFrame, file_name: Column) -> DataFrame:
    """``(line_id, file_name, line_no, line)`` of text files read as they lie on disk.

    ``line_id`` numbers all lines from 0 by ``file_name`` and place, ``line_no`` those
    of a file from 1, however the files are split for reading.
    """
    split = [file_name.alias("file_name"), F.col("_metadata.file_block_start").alias("_start")]
    lines = files.select(F.monotonically_increasing_id().alias("_row"), *split, F.col("value").cast("binary").alias("line"))
    # Spark reads large splits first, so each split's lines are moved to the split's place in input order.
    # One row per split of the input: small enough to number in one task and to broadcast.
    splits = lines.groupBy("file_name", "_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("file_name", "_start")) - F.col("_size")
    in_file = F.sum("_size").over(Window.partitionBy("file_name").orderBy("_start")) - F.col("_size")
    moves = [(before - F.col("_first")).alias("_move"), (in_file - F.col("_first") + 1).alias("_move_in_file")]
    placed = lines.join(F.broadcast(splits.select("file_name", "_start", *moves)), ["file_name", "_start"])
    return placed.select((F.col("_row") + F.col("_move")).alias("line_id"), "file_name", (F.col("_row") + F.col("_move_in_file")).alias("line_no"), "line")


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw TSV log files into ``(line_id, file_name, line)`` rows.

    Files are split on ``\\n`` only, so a CR before it stays in the line and is
    handled like the collected tables. ``line_id`` numbers lines from 0 by file
    path, then by position in the file. Compressed files (``.gz``, ``.bz2``) are
    read directly.
    """
    raw = spark.read.option("lineSep", "\n").option("wholetext", "false").text(path)
    return _numbered_lines(raw, F.col("_metadata.file_path")).drop("line_no")


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all raw log files below a folder into ``(line_id, file_name, line_no, line)`` rows.

    ``file_name`` is the path below the folder, and files are ordered by it;
    ``line_no`` is a line's position in its file, from 1. Otherwise as :func:`read_log_files`.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))  # a plus sign stands for itself in paths
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    return _numbered_lines(raw, F.substr(path, F.instr(path, F.lit(root)) + len(root)))


def spread_input(lines: DataFrame) -> DataFrame:
    """Spread a raw-line frame over all cores when it has fewer partitions than cores.

    Parsing costs far more than moving a line, so a scan of a few large splits
    is redistributed round-robin; a scan that already has enough partitions
    (any large log) is left alone.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def read_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split each line into ``raw_time`` and ``key`` without trimming or unquoting.

    The line's bytes lose one trailing CR; undecodable bytes give null
    ``raw_time`` and ``key``; a line without a tab has a null key; fields after
    the second are ignored. Other columns pass through unchanged.
    """
    others = [c for c in lines.columns if c != line]
    texts = spread_input(lines).select(*others, line_text(line).alias("_text"))
    return texts.select(*others, time_field("_text").alias("raw_time"), key_field("_text").alias("key"))


def parse_times(df: DataFrame, raw_time: str = "raw_time", out: str = "ts_sec") -> DataFrame:
    """Add ``out``: whole UTC epoch seconds of the lenient time text, or null."""
    return with_lenient_epoch_seconds(df, raw_time, out)


def parse_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Read, time-parse and judge every line.

    Returns the input columns plus ``raw_time``, ``key``, ``ts_sec`` and
    ``reason`` (null for a valid line; otherwise ``bad_utf8``, ``missing_key``
    or ``bad_time``, tested in that order).
    """
    texts = with_fenced_columns(spread_input(lines), {"_text": line_text(line)})
    split = texts.select("*", time_field("_text").alias("raw_time"), key_field("_text").alias("key"))
    timed = with_fenced_columns(parse_times(split, out="_ts"), {"ts_sec": F.col("_ts")}).drop("_ts")
    reason = (
        F.when(F.col("_text").isNull(), F.lit("bad_utf8"))
        .when(F.col("key").isNull(), F.lit("missing_key"))
        .when(F.col("ts_sec").isNull(), F.lit("bad_time"))
    )
    return timed.withColumn("reason", reason).drop("_text")


def valid_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """The accepted lines as ``(line_id, file_name, ts_sec, key)`` plus any extra input columns."""
    parsed = parse_log(lines, line)
    keep = [c for c in lines.columns if c != line] + ["ts_sec", "key"]
    return parsed.where(F.col("reason").isNull()).select(*keep)
