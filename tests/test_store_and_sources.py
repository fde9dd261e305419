"""Answers from a loaded store, input order of raw files, and loads that start from little."""

from __future__ import annotations

import json

import pytest
from helpers import spark_rows

from logscope.functions.parsing import parse_prefix
from logscope.plans import jobs
from logscope.plans.load import IncrementalStore, load_log
from logscope.sources.raw_log import read_log_files, valid_log
from logscope.sources.tables import read_table

REQUEST = "request_id long, kind string, prefix string, size int"


@pytest.fixture(scope="module")
def store(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store") / "log")
    load_log(read_table(spark, f"{data_dir}/sf0.001", "log_lines"), path, rows_per_file=100)
    return path


def test_store_answers_requests_like_the_raw_log(spark, data_dir, store):
    tables = f"{data_dir}/sf0.001"
    assert spark_rows(jobs.serve_store_requests(spark, tables, store=store)) == spark_rows(jobs.serve_requests(spark, tables))


def test_raw_files_are_numbered_in_input_order(spark, tmp_path):
    # Made-up log lines: a small first file, and a second one that is read in several splits.
    small, large = [f"2015-01-01\ta{i}" for i in range(3)], [f"2015-01-02\tb{i:05d}" for i in range(5_000)]
    (tmp_path / "a.tsv").write_text("\n".join(small) + "\n")
    (tmp_path / "b.tsv").write_text("\n".join(large) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_log_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    lines.sort(key=lambda r: r["line_id"])
    assert [r["line_id"] for r in lines] == list(range(5_003))
    assert [bytes(r["line"]).decode() for r in lines] == small + large


def test_first_dictionary_counts_without_loaded_files(spark, tmp_path):
    store = IncrementalStore(spark, str(tmp_path))
    store.seed(spark.createDataFrame([(7, "b")], "key_id long, key string"), spark.createDataFrame([], "file_name string, loaded_at timestamp"))
    lines = spark.createDataFrame([(0, "f", b"2015-01-01\ta"), (1, "f", b"2015-01-01\tb")], "line_id long, file_name string, line binary")
    assert {(r["line_id"], r["key_id"]) for r in store.load(lines).collect()} == {(0, 8), (1, 7)}


def test_far_years_are_real_dates(spark):
    lines = spark.createDataFrame([(0, "f", b"300000-02-29\ta"), (1, "f", b"5881580-01-01\tb")], "line_id long, file_name string, line binary")
    assert [r["ts_sec"] for r in valid_log(lines).collect()] == [parse_prefix("300000-02-29").lbound]


def test_joined_tables_are_not_spread_over_needless_partitions(spark, tmp_path):
    """The optimizer multiplies the sizes of joined tables; a range shuffle of the result goes by its real size."""
    from logscope.operators.ranking import range_partitions

    spark.range(300_000).selectExpr("id", "uuid() AS key").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    joined = rows.join(rows.withColumnRenamed("key", "other"), "id")
    assert range_partitions(joined) == int(spark.conf.get("spark.sql.shuffle.partitions"))
