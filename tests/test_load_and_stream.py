"""Loads, restarts and streams: the written tables obey their laws and streams equal batch runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logscope.operators import dictionary, events
from logscope.plans.load import IncrementalStore, create_day_store, load_log, merge_into_store, serve_between_loads_job
from logscope.sources.raw_log import valid_log
from logscope.sources.tables import read_table

from helpers import spark_rows


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_load_log_laws(spark, tables, tmp_path):
    lines = read_table(spark, tables, "log_lines")
    stored = load_log(lines, str(tmp_path / "store"), rows_per_file=3_000)
    quarantine = spark.read.parquet(str(tmp_path / "store/quarantine"))
    assert stored.count() + quarantine.count() == lines.count()
    dic = spark.read.parquet(str(tmp_path / "store/dictionary"))
    valid = valid_log(lines)
    assert dic.count() == valid.select("key").distinct().count()
    decoded = dictionary.decode_keys(stored, dic).select("line_id", "ts_sec", "key")
    assert decoded.exceptAll(valid.select("line_id", "ts_sec", "key")).count() == 0
    spans = spark.read.parquet(str(tmp_path / "store/spans")).collect()
    assert all(1 <= s["n_rows"] <= 3_000 for s in spans) and sum(s["n_rows"] for s in spans) == stored.count()
    with pytest.raises(RuntimeError, match="rejected log line"):
        load_log(lines, str(tmp_path / "strict"), on_error="fail")


def test_incremental_load_resumes_without_loading_twice(spark, tables, tmp_path):
    lines = read_table(spark, tables, "log_lines")
    store = IncrementalStore(spark, str(tmp_path / "inc"))
    store.seed(read_table(spark, tables, "key_dictionary"), read_table(spark, tables, "loaded_files"))
    # A run that stops after writing its rows but before recording its files.
    store.load(lines, stop_before_commit=True)
    assert store.events().count() == 0
    first = store.load(lines).count()
    assert first > 0 and store.events().count() == first
    assert store.load(lines).count() == 0
    assert store.events().count() == first
    ids = store.dictionary()
    assert ids.count() == ids.select("key").distinct().count() == ids.select("key_id").distinct().count()


def test_stopped_load_is_committed_without_reading_again(spark, tables, tmp_path):
    lines = read_table(spark, f"{tables}/../sf0.001", "log_lines")
    valid = valid_log(lines)
    store = IncrementalStore(spark, str(tmp_path / "inc"))
    assert store.resume() is None
    store.load(lines.where("file_name < 'raw/2015-12'"))
    early, early_keys = store.snapshot()
    first = early.count()
    store.load(lines, stop_before_commit=True)
    assert store.snapshot()[0].count() == first < valid.count()
    assert store.resume() is not None and store.resume() is None
    later, later_keys = store.snapshot()
    # a snapshot taken before the commit stays as it was
    assert early.count() == first and early_keys.count() == valid.where("file_name < 'raw/2015-12'").select("key").distinct().count()
    decoded = dictionary.decode_keys(later, later_keys).select("line_id", "ts_sec", "key")
    assert spark_rows(decoded) == spark_rows(valid.select("line_id", "ts_sec", "key"))
    assert store.load(lines).count() == 0


def test_batch_older_than_a_committed_one_is_not_committed(spark, tables, tmp_path):
    lines = read_table(spark, f"{tables}/../sf0.001", "log_lines")
    store = IncrementalStore(spark, str(tmp_path / "inc"))
    store.load(lines, stop_before_commit=True)
    store.load(lines)
    assert store.resume() is None
    assert store.snapshot()[0].count() == valid_log(lines).count()


def test_extend_dictionary_twice_adds_nothing(spark, tables):
    log = valid_log(read_table(spark, tables, "log_lines"))
    old = read_table(spark, tables, "key_dictionary")
    once = dictionary.extend_dictionary(old, log).persist()
    twice = dictionary.extend_dictionary(once, log)
    assert sorted(twice.collect()) == sorted(once.collect())
    assert old.exceptAll(once).count() == 0


def test_merged_rows_are_worked_out_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        seen.add(1)
        return key

    rows = spark.range(100).select(F.col("id").alias("ts_sec"), counted(F.col("id").cast("string")).alias("key"))
    assert merge_into_store(str(tmp_path / "store"), rows).count() == 100
    assert seen.value == 100


def test_merge_rewrites_only_covered_days(spark, tmp_path):
    old = spark.createDataFrame([(d * 86400 + 5, f"o{d}") for d in range(16_000, 16_005)], "ts_sec long, key string")
    store = str(tmp_path / "days")
    create_day_store(old, store)
    untouched = os.path.join(store, "day=16000")
    before = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}
    new = spark.createDataFrame([(16_003 * 86400 + 7, "n3"), (16_009 * 86400, "n9")], "ts_sec long, key string")
    merged = {(r["ts_sec"], r["key"], r["origin"]) for r in merge_into_store(store, new).collect()}
    assert {k for _, k, o in merged if o == "new"} == {"n3", "n9"}
    assert {k for _, k, o in merged if o == "old"} == {"o16000", "o16001", "o16002", "o16004"}
    assert {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)} == before


def _land(df, folder: str, slices: int) -> None:
    """Write ``df`` as ``slices`` files in ``_slice`` order, each landing after the one before."""
    for i in range(slices):
        path = f"{folder}/slice-{i:03d}"
        df.where(F.col("_slice") == i).drop("_slice").repartition(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def landed_events(spark, tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("events-landing"))
    qe = read_table(spark, tables, "query_events")
    bounds = qe.select(F.unix_micros("arrived_at").alias("t")).approxQuantile("t", [0.25, 0.5, 0.75], 0.0)
    order = F.unix_micros("arrived_at")
    staged = qe.withColumn("_slice", sum((F.when(order >= b, 1).otherwise(0) for b in bounds), F.lit(0)))
    _land(staged, folder, 4)
    return qe, folder
