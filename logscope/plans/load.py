"""Loading raw logs into the store: full loads, incremental loads and store merges.

A store folder holds three Parquet tables:

* ``dictionary`` - ``(key_id, key)``;
* ``events`` - ``(ts_sec, key_id, line_id)`` in time-sorted files (in
  ``day=`` folders once the store is large), so period filters skip folders
  and row groups;
* ``manifest`` - ``(file_name, loaded_at, batch)``, one row per loaded file
  (incremental stores only).

Incremental loads write every batch under its own ``batch=`` folder, then a row
for it in ``written`` and, last of all, one in ``commits``. A batch without the
last row was stopped part-way and readers ignore it. If it was written whole, it
can still be committed; otherwise the next run loads its files again. Either way
no file is ever counted twice. Loads never replace tables that are already there.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.times import utc_day_number
from logscope.operators import dictionary as dictionaries
from logscope.operators.joins import broadcast_if_small
from logscope.operators.layout import ROWS_PER_FILE, time_spans, write_store_events
from logscope.operators.ranking import positions, range_partitions
from logscope.operators.requests import render_answers, request_bounds, reused
from logscope.operators.store import read_store, store_answers, store_hits
from logscope.sources.raw_log import parse_log, read_log_folder
from logscope.sources.tables import read_table
from logscope.workspace import Scratch, new_run_dir


def _stage_parsed(scratch: Scratch, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and judge every line once and write the result; later steps read the written table."""
    bad_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return scratch.save("parsed", parse_log(lines).select("line_id", "file_name", "ts_sec", "key", "reason", bad_line, *keep))


def _check_rejects(staged: DataFrame, on_error: str) -> None:
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    if on_error == "fail":
        bad = staged.where(F.col("reason").isNotNull()).select("line_id", "reason").first()
        if bad is not None:
            raise RuntimeError(f"rejected log line {bad['line_id']}: {bad['reason']}")


def _write_encoded(scratch: Scratch, valid: DataFrame, dictionary: DataFrame, path: str, rows_per_file: int) -> None:
    """Replace keys by ids once, then lay the rows out in time order."""
    encoded = dictionaries.encode_keys(valid.drop("file_name"), dictionary)
    ordered = encoded.select("ts_sec", "key_id", "line_id", *[c for c in encoded.columns if c not in ("ts_sec", "key_id", "line_id")])
    write_store_events(scratch.save("encoded", ordered), path, rows_per_file)


def load_log(
    lines: DataFrame, store: str, on_error: str = "reject", rows_per_file: int = ROWS_PER_FILE, keep: Sequence[str] = ()
) -> DataFrame:
    """Validate, dictionary-encode and time-sort raw lines into a new store at ``store``.

    Writes ``quarantine`` (rejects), ``dictionary``, ``events`` (at most
    ``rows_per_file`` rows a file, ordered by time then line) and ``spans``
    (first time, last time and rows of each stored file). Returns the stored
    ``(line_id, ts_sec, key_id)`` rows. ``keep`` names further columns of ``lines``
    that events and quarantine hold as well.
    """
    spark = lines.sparkSession
    scratch = Scratch(spark, "load")
    staged = _stage_parsed(scratch, lines, keep)
    _check_rejects(staged, on_error)
    staged.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason", *keep).write.parquet(
        f"{store}/quarantine"
    )
    valid = staged.where(F.col("reason").isNull()).select("line_id", "ts_sec", "key", *keep)
    dictionaries.build_dictionary(valid).write.parquet(f"{store}/dictionary")
    _write_encoded(scratch, valid, spark.read.parquet(f"{store}/dictionary"), f"{store}/events", rows_per_file)
    scratch.drop()
    stored = spark.read.parquet(f"{store}/events")
    time_spans(stored).write.parquet(f"{store}/spans")
    return stored.select("line_id", "ts_sec", "key_id", *keep)


def load_log_job(spark: SparkSession, tables: str) -> DataFrame:
    return load_log(read_table(spark, tables, "log_lines"), new_run_dir(spark, "load"))


def load_log_folder(spark: SparkSession, folder: str, store: str, on_error: str = "reject", rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Load all raw log files below ``folder`` into a new store at ``store``.

    Files are taken in the order of their paths. Events and quarantined lines keep
    ``path`` (below the folder) and ``line_no`` (position in the file, from 1).
    Returns ``(path, line_no, ts_sec, key_id)``.
    """
    lines = read_log_folder(spark, folder).withColumn("path", F.col("file_name"))
    return load_log(lines, store, on_error, rows_per_file, keep=["path", "line_no"]).select("path", "line_no", "ts_sec", "key_id")


# ------------------------------------------------------------------ incremental


class IncrementalStore:
    """A store that grows by batches of newly collected log files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:  # no batch written yet
            return self.spark.createDataFrame([], schema)

    def manifest(self) -> DataFrame:
        return self._committed("manifest", "file_name string, loaded_at timestamp")

    def committed_batches(self) -> DataFrame:
        return self._read("commits", "noted_at timestamp, batch long").select("batch").distinct()

    def _note(self, name: str, batch: int) -> None:
        """Record that a batch is ``written``, or that it counts from now on (``commits``)."""
        row = self.spark.range(1).select(F.current_timestamp().alias("noted_at"))
        row.write.parquet(f"{self.root}/{name}/batch={batch}")

    def _committed(self, name: str, schema: str) -> DataFrame:
        rows = self._read(name, schema + ", batch long")
        batches, _ = broadcast_if_small(self.committed_batches())
        return rows.join(batches, "batch", "left_semi")

    def dictionary(self) -> DataFrame:
        return self._committed("dictionary", "key_id long, key string").select("key_id", "key")

    def events(self) -> DataFrame:
        return self._committed("events", "ts_sec long, key_id long, line_id long")

    def seed(self, dictionary: DataFrame, manifest: DataFrame) -> None:
        """Start from an earlier load: its dictionary and its list of loaded files (batch 0)."""
        dictionary.select("key_id", "key").write.parquet(f"{self.root}/dictionary/batch=0")
        first = manifest.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
        first.write.parquet(f"{self.root}/manifest/batch=0")
        self._note("commits", 0)

    def load(self, lines: DataFrame, rows_per_file: int = ROWS_PER_FILE, stop_before_commit: bool = False) -> DataFrame:
        """Load every file of ``lines`` not yet committed; return this batch's ``(line_id, ts_sec, key_id)``."""
        batch, scratch = time.time_ns(), Scratch(self.spark, "load")
        loaded = self.manifest().select("file_name").distinct()
        pending_files = lines.select("file_name").distinct().join(loaded, "file_name", "left_anti")
        files, _ = broadcast_if_small(pending_files)
        pending = lines.join(files, "file_name", "left_semi")
        staged = _stage_parsed(scratch, pending)
        staged.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason").write.parquet(
            f"{self.root}/quarantine/batch={batch}"
        )
        valid = staged.where(F.col("reason").isNull()).select("line_id", "file_name", "ts_sec", "key")
        known = self.dictionary()
        fresh = dictionaries.missing_keys(valid, known)
        top = known.agg(F.max("key_id")).first()[0]
        start = -1 if top is None else int(top)
        new_ids = positions(fresh.select("key", "first_line_id"), [("first_line_id", True)], "_pos").select(
            (F.col("_pos") + F.lit(start + 1)).alias("key_id"), "key"
        )
        new_ids.write.parquet(f"{self.root}/dictionary/batch={batch}")
        batch_dictionary = self.dictionary().unionByName(
            self.spark.read.parquet(f"{self.root}/dictionary/batch={batch}")
        )
        _write_encoded(scratch, valid, batch_dictionary, f"{self.root}/events/batch={batch}", rows_per_file)
        files = staged.select("file_name").distinct().withColumn("loaded_at", F.current_timestamp())
        files.write.parquet(f"{self.root}/manifest/batch={batch}")
        scratch.drop()
        self._note("written", batch)
        if not stop_before_commit:
            self._note("commits", batch)
        return self._batch_events(batch)

    def resume(self) -> int | None:
        """Commit the batch that a stopped load had written whole; returns its number, or None without such a batch.

        Its rows are not read again. A batch that is older than a committed one is
        left alone, because the files may have been loaded since; so is one that
        was stopped while it was written. The next :meth:`load` takes their files.
        """
        written = self._read("written", "noted_at timestamp, batch long").agg(F.max("batch")).first()[0]
        last = self.committed_batches().agg(F.max("batch")).first()[0]
        if written is None or (last is not None and last >= written):
            return None
        self._note("commits", written)
        return written

    def snapshot(self) -> tuple[DataFrame, DataFrame]:
        """``(events, dictionary)`` as committed now; batches committed later do not appear in them."""
        return read_store(self.spark, self.root)

    def _batch_events(self, batch: int) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.root}/events/batch={batch}")
        return rows.select("line_id", "ts_sec", "key_id")


def incremental_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load the files the manifest does not list, reusing the earlier dictionary's ids."""
    store = IncrementalStore(spark, new_run_dir(spark, "incremental"))
    store.seed(read_table(spark, tables, "key_dictionary"), read_table(spark, tables, "loaded_files"))
    return store.load(read_table(spark, tables, "log_lines"))


def serve_between_loads_job(spark: SparkSession, tables: str) -> DataFrame:
    """The request table answered while a load stands half finished, and again once it was resumed.

    The files that ``loaded_files`` names are committed. All others are written by a
    load that stops before its commit, so the first answers do not hold them.
    """
    lines, requests = read_table(spark, tables, "log_lines"), read_table(spark, tables, "requests")
    loaded = read_table(spark, tables, "loaded_files").select("file_name").distinct()
    store = IncrementalStore(spark, new_run_dir(spark, "served"))
    store.load(lines.join(loaded, "file_name", "left_semi"))
    store.load(lines, stop_before_commit=True)
    asked = reused(request_bounds(requests))
    before = store_hits(store.snapshot()[0], asked)
    store.resume()
    events, dictionary = store.snapshot()  # resuming adds keys, and changes no id
    answers = store_answers(asked, dictionary, body_before=before, body_after=store_hits(events, asked))
    return render_answers(*answers, "body_before", "body_after")


# ------------------------------------------------------------------ dictionary upsert


def extend_dictionary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the valid log's keys into the dictionary and write it back as a new table."""
    from logscope.sources.raw_log import valid_log

    extended = dictionaries.extend_dictionary(
        read_table(spark, tables, "key_dictionary"), valid_log(read_table(spark, tables, "log_lines"))
    )
    path = f"{new_run_dir(spark, 'dictionary')}/dictionary"
    extended.write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ store merge


def _write_days(rows: DataFrame, store: str, origin: str, mode: str, **options: str) -> DataFrame:
    """Write ``(ts_sec, key)`` rows to their ``day`` folders, range-partitioned by time, so that a busy day is spread over several tasks.

    Finding the ranges reads the rows once more than writing them, so they are parsed or decoded only once, into a table.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "days")
    staged = scratch.save("rows", rows.select("ts_sec", "key", F.lit(origin).alias("origin"), utc_day_number(F.col("ts_sec")).alias("day")))
    ordered = staged.repartitionByRange(range_partitions(staged), "day", "ts_sec").sortWithinPartitions("day", "ts_sec")
    ordered.write.mode(mode).options(**options).partitionBy("day").parquet(store)
    scratch.drop()
    return spark.read.parquet(store)


def merge_into_store(store: str, new_rows: DataFrame) -> DataFrame:
    """Replace the store's rows for every UTC day that ``new_rows`` covers.

    The store is a Parquet folder of ``(ts_sec, key, origin)`` partitioned by
    ``day``. Only the covered day partitions are rewritten, each ordered by
    time; all other days stay untouched.
    """
    return _write_days(new_rows, store, "new", "overwrite", partitionOverwriteMode="dynamic")


def create_day_store(rows: DataFrame, store: str, origin: str = "old") -> DataFrame:
    """Write ``(ts_sec, key)`` rows as a day-partitioned store ordered by time."""
    return _write_days(rows, store, origin, "errorifexists")


def merge_stores_job(spark: SparkSession, tables: str) -> DataFrame:
    """Lay the earlier encoded store out by day (keys decoded), then merge the new load into it."""
    from logscope.sources.raw_log import valid_log

    store = f"{new_run_dir(spark, 'merge')}/store"
    old = dictionaries.decode_keys(read_table(spark, tables, "encoded_log"), read_table(spark, tables, "key_dictionary"))
    create_day_store(old.select("ts_sec", "key"), store)
    merged = merge_into_store(store, valid_log(read_table(spark, tables, "log_lines")))
    return merged.select("ts_sec", "key", "origin")
