"""Data-quality reports on raw logs, dictionaries, stores and load manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.times import period_start, utc_date
from logscope.operators.dictionary import missing_keys

# Lines per block when computing a running maximum inside a file; bounds the
# rows any one task orders, even for a file holding a large share of the log.
LINES_PER_BLOCK = 1_000_000


def reject_summary(rejected: DataFrame) -> DataFrame:
    """``(file_name, reason, n_lines, first_line_id)`` per file and reason with rejects."""
    return rejected.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line, copies, first_line_id)`` for byte-identical lines repeated in a file."""
    grouped = lines.groupBy("file_name", "line").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id")
    )
    return grouped.where(F.col("copies") >= 2)


def late_lines(log: DataFrame, ts: str = "ts_sec", seq: str = "line_id", file: str = "file_name") -> DataFrame:
    """``(line_id, file_name, ts_sec, lateness)`` of lines written after a later time in the same file.

    The running maximum of earlier times is computed in blocks of line ids: a
    block's maximum is carried into the blocks after it, and only one block is
    ordered by any task.
    """
    staged = log.select(
        F.col(seq).alias("line_id"),
        F.col(file).alias("file_name"),
        F.col(ts).alias("ts_sec"),
        F.floor(F.col(seq) / LINES_PER_BLOCK).alias("_block"),
    )
    block_max = staged.groupBy("file_name", "_block").agg(F.max("ts_sec").alias("_block_max"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("file_name", "_block", F.max("_block_max").over(before).alias("_carry"))
    inside = Window.partitionBy("file_name", "_block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    with_prior = staged.withColumn("_prior", F.max("ts_sec").over(inside)).join(carried, ["file_name", "_block"])
    prior = F.greatest(F.col("_prior"), F.col("_carry"))
    late = with_prior.where(prior > F.col("ts_sec"))
    return late.select("line_id", "file_name", "ts_sec", (prior - F.col("ts_sec")).alias("lateness"))


def collector_health(parsed: DataFrame) -> DataFrame:
    """Rejected, late and repeated lines per collector and hour, as counts and as shares of its lines.

    ``parsed`` has ``line_id, file_name, line, ts_sec`` and ``reason``, as
    :func:`logscope.sources.raw_log.parse_log` gives them. A rejected line has no
    time, so each line counts in the hour of its file's clock: the latest valid
    time up to that line, or the first valid one for lines before it. Files without
    valid lines have no hour. The collector is the file's base name up to its last
    hyphen. A line is late if the clock is ahead of it, and a duplicate if the same
    bytes stand earlier in the file. The clock is kept in blocks of lines, as in
    :func:`late_lines`, so no task orders a whole file.
    """
    valid_time = F.when(F.col("reason").isNull(), F.col("ts_sec"))
    staged = parsed.select("line_id", "file_name", "line", "reason", valid_time.alias("ts_sec"), F.floor(F.col("line_id") / LINES_PER_BLOCK).alias("_block"))
    first = F.min(F.when(F.col("ts_sec").isNotNull(), F.struct("line_id", "ts_sec")))
    blocks = staged.groupBy("file_name", "_block").agg(F.max("ts_sec").alias("_block_max"), first.alias("_first"))
    whole_file = Window.partitionBy("file_name")
    before = whole_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("file_name", "_block", F.max("_block_max").over(before).alias("_carry"), F.min("_first").over(whole_file)["ts_sec"].alias("_start"))
    so_far = Window.partitionBy("file_name", "_block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, 0)
    timed = staged.withColumn("_latest", F.max("ts_sec").over(so_far)).join(carried, ["file_name", "_block"])
    clock = F.coalesce(F.greatest("_latest", "_carry"), F.col("_start"))
    copies = Window.partitionBy("file_name", "line")
    base = F.substring_index("file_name", "/", -1)
    judged = timed.select(
        F.when(base.contains("-"), F.regexp_replace(base, r"(?s)-[^-]*\z", "")).otherwise(base).alias("collector"),
        period_start(clock, "hour").alias("hour_start"),
        F.col("reason").isNotNull().alias("rejected"),
        F.coalesce(clock > F.col("ts_sec"), F.lit(False)).alias("late"),
        (F.min("line_id").over(copies) < F.col("line_id")).alias("duplicates"),
    )
    counts = judged.groupBy("collector", "hour_start").agg(F.count(F.lit(1)).alias("lines"), *[F.count_if(c).alias(c) for c in ("rejected", "late", "duplicates")])
    rates = {"reject_rate": "rejected", "late_rate": "late", "duplicate_rate": "duplicates"}
    return counts.select("*", *[(F.col(c) / F.col("lines")).alias(name) for name, c in rates.items()])


def reconcile_days(log: DataFrame, events: DataFrame) -> DataFrame:
    """Hits and keys of two collections of the same searches, compared day by day.

    Both have ``ts_sec`` and ``key``, a row for each hit. Returns ``day, log_hits,
    event_hits, log_only_keys, event_only_keys, equal_keys`` (same hits on both
    sides) and ``differing_keys``. Both sides are counted by day and key in one
    aggregation, so they are never joined.
    """
    sides = log.select("ts_sec", "key", F.lit(1).alias("l"), F.lit(0).alias("e")).unionByName(events.select("ts_sec", "key", F.lit(0).alias("l"), F.lit(1).alias("e")))
    keys = sides.groupBy(utc_date(F.col("ts_sec")).alias("day"), "key").agg(F.sum("l").alias("l"), F.sum("e").alias("e"))
    return keys.groupBy("day").agg(
        F.sum("l").alias("log_hits"),
        F.sum("e").alias("event_hits"),
        F.count_if(F.col("e") == 0).alias("log_only_keys"),
        F.count_if(F.col("l") == 0).alias("event_only_keys"),
        F.count_if(F.col("l") == F.col("e")).alias("equal_keys"),
        F.count_if((F.col("l") != F.col("e")) & (F.col("l") > 0) & (F.col("e") > 0)).alias("differing_keys"),
    )


def fold_key(key: F.Column) -> F.Column:
    """Key with outer spaces removed and lower-cased by Unicode rules (accents kept as they are)."""
    return F.lower(F.trim(key))


def case_variant_keys(log: DataFrame, key: str = "key") -> DataFrame:
    """``(folded, key, hits, variants)`` for exact keys sharing a folded form with another key."""
    per_key = log.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("hits"))
    folded = per_key.withColumn("folded", fold_key(F.col("key")))
    shared = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return folded.join(shared, "folded").select("folded", "key", "hits", "variants")


def dictionary_gaps(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(key, hits, first_line_id)`` of log keys absent from the dictionary."""
    return missing_keys(log, dictionary)


def dangling_key_ids(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(key_id, rows, first_ts, last_ts)`` of stored ids the dictionary lacks."""
    per_id = encoded.groupBy("key_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts_sec").alias("first_ts"), F.max("ts_sec").alias("last_ts")
    )
    return per_id.join(dictionary.select("key_id"), "key_id", "left_anti")


def unused_dictionary_keys(dictionary: DataFrame, encoded: DataFrame, log: DataFrame, key: str = "key") -> DataFrame:
    """``(key_id, key)`` of dictionary rows used neither by the store nor by the log."""
    used_ids = encoded.select("key_id").distinct()
    used_keys = log.select(F.col(key).alias("key")).distinct()
    unused = dictionary.select("key_id", "key").join(used_ids, "key_id", "left_anti")
    return unused.join(used_keys, "key", "left_anti").select("key_id", "key")


def pending_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(file_name, status, n_lines, commits, last_loaded_at)`` for every file of the log or manifest."""
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    commits = manifest.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("commits"), F.max("loaded_at").alias("last_loaded_at")
    )
    joined = per_file.join(commits, "file_name", "full_outer")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    n_commits = F.coalesce(F.col("commits"), F.lit(0)).cast("long")
    status = (
        F.when(n_lines == 0, "unknown")
        .when(n_commits == 0, "pending")
        .when(n_commits == 1, "loaded")
        .otherwise("reloaded")
    )
    return joined.select("file_name", status.alias("status"), n_lines.alias("n_lines"), n_commits.alias("commits"), "last_loaded_at")
