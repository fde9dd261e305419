"""The corpus pipeline end to end: rejected, repeated and contaminated documents go, the rest is encoded."""

from __future__ import annotations

import corpus_pipeline


def test_runs_on_clean_and_on_odd_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        out = corpus_pipeline.run(spark, f"{data_dir}/{folder}")
        total = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").count()
        assert 0.5 * total < out.count() < total
        assert out.columns[:2] == ["doc_id", "lang"] and out.where("length(ids) <> 4 * n_tokens").isEmpty()
