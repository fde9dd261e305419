"""A store of log events that may lie in many small files, and its compaction into few time-ordered ones.

The store is a folder of editions. Each edition holds all events, and a row in
``current`` says that it is complete; that row is written last. Readers take the
latest complete edition, so while a new one is written, or after a compaction
that stopped half-way, they still see every event exactly once. Older editions
may be deleted once nobody reads them any more.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators.layout import ROWS_PER_FILE, time_clustered
from logscope.sources.raw_log import valid_log
from logscope.sources.tables import read_table
from logscope.workspace import new_run_dir

EVENTS = "line_id long, ts_sec long, key string"


class EventStore:
    """Events ``(line_id, ts_sec, key)`` below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _complete(self, edition: int) -> None:
        self.spark.range(1).select(F.current_timestamp().alias("completed_at")).write.parquet(f"{self.root}/current/edition={edition}")

    def land(self, log: DataFrame) -> None:
        """Write ``(line_id, ts_sec, key, file_name)`` rows as they were collected: stored files of their own for each log file."""
        edition = time.time_ns()
        rows = log.repartition("file_name").sortWithinPartitions("file_name", "line_id").select("line_id", "ts_sec", "key", "file_name")
        rows.write.partitionBy("file_name").parquet(f"{self.root}/events/edition={edition}")
        self._complete(edition)

    def events(self) -> DataFrame:
        """``(line_id, ts_sec, key, file)``: every event, and the stored file that holds it."""
        latest = self.spark.read.parquet(f"{self.root}/current").agg(F.max("edition")).first()[0]
        rows = self.spark.read.schema(EVENTS).option("recursiveFileLookup", "true").parquet(f"{self.root}/events/edition={latest}")
        return rows.select("line_id", "ts_sec", "key", F.col("_metadata.file_path").alias("file"))

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Rewrite all events in time order, ``rows_per_file`` to a file at most.

        There are at most twice as many files as that takes, and each holds an
        unbroken run of events by time, then line.
        """
        edition = time.time_ns()
        rows = time_clustered(self.events().drop("file"), rows_per_file)
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(f"{self.root}/events/edition={edition}")
        self._complete(edition)


def compact_store_job(spark: SparkSession, tables: str) -> DataFrame:
    """The valid log, stored file by file as it was collected, after its compaction."""
    store = EventStore(spark, f"{new_run_dir(spark, 'events')}/store")
    store.land(valid_log(read_table(spark, tables, "log_lines")))
    store.compact()
    return store.events()
