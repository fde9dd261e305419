"""Erase searches from a loaded store, to answer privacy requests."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators.joins import broadcast_if_small
from logscope.operators.layout import ROWS_PER_FILE, time_spans, write_store_events
from logscope.plans.load import load_log
from logscope.sources.tables import read_table
from logscope.workspace import Scratch, new_run_dir

_FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _holds_any(text: Column, wanted: Sequence[str]) -> Column:
    """Whether a text contains any of the wanted ones; A to Z match in either case, all else exactly."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.exists(F.array(*[F.lit(w.translate(_FOLD)) for w in wanted]).cast("array<string>"), lambda w: F.contains(folded, w))


def copy_without(spark: SparkSession, store: str, target: str, texts: Sequence[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write the store at ``store`` again to ``target``, without any search that contains one of ``texts``.

    Keys that contain a text, also inside a word, leave the dictionary with all
    their events; their ids are not given to other keys. Quarantined lines whose
    bytes contain a text leave too. A null or empty text is an error, and no
    texts erase nothing. The old store is left to its owner to delete. Returns the
    events that stay, as ``(line_id, ts_sec, key_id)``.
    """
    if not all(texts):
        raise ValueError("texts to erase must not be null or empty")
    dictionary = spark.read.parquet(f"{store}/dictionary")
    gone = _holds_any(F.col("key"), texts)
    erased, _ = broadcast_if_small(dictionary.where(gone).select("key_id"))
    dictionary.where(~gone).write.parquet(f"{target}/dictionary")
    # bytes as characters of their own, so that lines that are not UTF-8 are searched too
    in_bytes = [t.encode().decode("latin-1") for t in texts]
    quarantine = spark.read.parquet(f"{store}/quarantine")
    quarantine.where(~_holds_any(F.decode("line", "ISO-8859-1"), in_bytes)).write.parquet(f"{target}/quarantine")
    write_store_events(spark.read.parquet(f"{store}/events").join(erased, "key_id", "left_anti").select("ts_sec", "key_id", "line_id"), f"{target}/events", rows_per_file)
    stored = spark.read.parquet(f"{target}/events")
    time_spans(stored).write.parquet(f"{target}/spans")
    return stored.select("line_id", "ts_sec", "key_id")


def erase_searches_job(spark: SparkSession, tables: str, texts: Sequence[str] = ("spark", "lanternpost.example%2F2015")) -> DataFrame:
    """The store that the log loads into, after erasing ``texts``; the first store is deleted."""
    first = Scratch(spark, "erase")
    old = first.folder("store")
    load_log(read_table(spark, tables, "log_lines"), old)
    kept = copy_without(spark, old, f"{new_run_dir(spark, 'erased')}/store", texts)
    first.drop()
    return kept
