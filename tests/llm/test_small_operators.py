"""Sharding, order-sensitive fingerprints, and the trained classifiers."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logscope.llm import jobs, quality, toxicity
from logscope.llm.order_minhash import likeness, with_fingerprint
from logscope.llm.sharding import lookup_table, place


def test_lookup_table_is_even_and_moves_little():
    shards = {f"s{i}": 1 + (i == 0) for i in range(20)}
    table = lookup_table(shards)
    held = Counter(table)
    assert max(held[s] / w for s, w in shards.items()) < 1.02 * min(held[s] / w for s, w in shards.items())
    fewer = lookup_table({s: w for s, w in shards.items() if s != "s7"})
    assert sum(a != b for a, b in zip(table, fewer, strict=True) if a != "s7") < 0.1 * len(table)
    with pytest.raises(ValueError):
        lookup_table(shards, 100)


def test_places_every_row(spark):
    rows = [(k, i, "mine") for i in range(3000) for k in ([None] if i % 3 == 0 else [f"k{i % 50}"])]
    df = spark.createDataFrame(rows, "key string, n int, shard string")
    out = place(df, "key", {"a": 1, "b": 1, "c": 2}).collect()
    assert len(out) == 3000
    assert all(len({r.shard for r in out if r.key == k}) == 1 for k in {r.key for r in out} - {None})
    nulls = Counter(r.shard for r in out if r.key is None)
    assert len(nulls) == 3 and max(nulls.values()) < 650
    assert place(df.limit(0), "key", {"a": 1}).count() == 0


def test_documents_are_placed_whole(spark, tmp_path):
    docs = spark.range(600).selectExpr("if(id < 500, null, id) as doc_id", "concat('text ', id) as text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = jobs.shard_documents(spark, str(tmp_path)).collect()
    assert {r.text for r in out} == {f"text {i}" for i in range(600)}
    assert len({r.shard for r in out if r.doc_id is None}) > 100


def test_fingerprints_follow_edits_and_order(spark):
    words = [f"w{i}" for i in range(600)]
    swapped = words[300:] + words[:300]
    mixed = words[::2] + words[1::2]
    half = words[:300] + [f"x{i}" for i in range(300)]
    texts = [words, [*words[:-6], *"abcdef"], half, mixed, [f"y{i}" for i in range(600)], swapped, ["same"] * 900, ["same"] * 899]
    rows = [(i, " ".join(t), "old") for i, t in enumerate(texts)] + [(8, None, ""), (9, " \n", ""), (10, "é", ""), (11, "\té ", "")]
    prints = with_fingerprint(spark.createDataFrame(rows, "id int, text string, fingerprint string")).select("id", "fingerprint")
    pairs = prints.alias("a").crossJoin(prints.alias("b")).select("a.id", F.col("b.id").alias("other"), likeness(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("near"))
    near = {(r.id, r.other): r.near for r in pairs.collect()}
    assert near[0, 1] > 0.8 and 0.02 < near[0, 2] < 0.35 and near[0, 3] == near[0, 4] == 0
    assert near[0, 5] < 0.75 < near[6, 7] and near[8, 9] == near[10, 11] == 1 and near[0, 8] == 0


def test_fingerprints_follow_order_in_short_texts(spark):
    rows = []
    for n in (20, 40, 80, 120):
        for i in range(40):
            words = [f"w{i}-{j}" for j in range(n)]
            rows.append((n, " ".join(words), " ".join(words[n // 2 :] + words[: n // 2])))
    both = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "n int, text string, swapped string"), "text", "a"), "swapped", "b")
    near = {r.n: r.near for r in both.groupBy("n").agg(F.avg(likeness(F.col("a"), F.col("b"))).alias("near")).collect()}
    for n, found in near.items():
        # both least runs must be among the n - 4 shared of n + 4, and in the same half
        shared = n - 4
        expected = shared * (shared - 1) / ((n + 4) * (n + 3)) * (shared / 2 - 1) / (shared - 1)
        assert abs(found - expected) < 0.04, (n, found, expected)


def test_toxicity_learns_words(spark):
    # sentences with a made-up insult in half of them
    text = lambda i: " ".join(f"w{(i * 7 + j * j) % 97}" for j in range(40)) + (" you Zorgle! again" if i % 2 else " you all again")
    rows = spark.createDataFrame([(i, text(i), i % 2, "en") for i in range(400)], "doc_id int, text string, toxic int, lang string")
    model = toxicity.train_toxicity(rows.where("doc_id < 300"))
    docs = rows.where("doc_id >= 300").drop("toxic").unionByName(spark.createDataFrame([(None, None, None), (-1, "", "xx")], "doc_id int, text string, lang string"))
    out = toxicity.score_toxicity(docs, model).collect()
    assert len(out) == 102 and all(0 <= r.score <= 1 for r in out)
    assert sum(r.toxic == bool(r.doc_id % 2) for r in out if (r.doc_id or 0) > 0) >= 98
    assert not any(r.toxic for r in out if (r.doc_id or 0) <= 0)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    alone = toxicity.train_toxicity(rows.where("toxic = 0"))
    assert not any(r.toxic for r in toxicity.score_toxicity(docs, alone).collect())


def test_toxicity_thresholds_follow_the_shares_of_the_labels(spark, monkeypatch):
    # 100 toxic and 100 clean documents; a fifth of the clean ones scores 0.72
    score = np.array([0.71] * 30 + [0.9] * 70 + [0.72] * 20 + [0.1] * 80)
    toxic, lang = np.repeat([1, 0], 100), np.array(["en"] * 200, object)
    cut = lambda s, clean: toxicity._thresholds(s, toxic, lang, 0.7, np.where(toxic == 1, 1.0, clean))["en"]
    assert cut(score, 1.0) == 0.7 and cut(score, 50.0) == 0.75
    assert 0.1 < cut(np.where(toxic == 1, 0.5, 0.1), 1.0) <= 0.5
    monkeypatch.setattr(toxicity, "SAMPLE", 10)
    labels = spark.range(100).selectExpr("id as doc_id", "int(id < 5) as toxic")
    sample = toxicity.labelled_sample(labels.select("doc_id"), labels).groupBy("toxic").agg(F.sum("stands_for").alias("n"))
    assert {r.toxic: r.n for r in sample.collect()} == {0: 95, 1: 5}


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    # made-up insults; each is in eight documents only, so that a part of the documents does not show them all
    monkeypatch.setattr(toxicity, "SAMPLE", 100)
    text = lambda i: " ".join(f"w{(i * 7 + j * j) % 97}" for j in range(20)) + (f" zorgle{i // 16}" if i % 2 else f" kindly{i // 16}") + f" n{i}"
    rows = spark.createDataFrame([(i, text(i), i % 2, "en") for i in range(1_600)], "doc_id int, text string, toxic int, lang string")
    labels = rows.select("doc_id", "toxic")
    docs = toxicity.labelled_sample(rows.drop("toxic"), labels)
    assert docs.count() == 1_600
    model = toxicity.train_toxicity(docs)
    insults = spark.createDataFrame([(k, f"{w}{k} w1 w2", "en") for k in range(100) for w in ("zorgle", "kindly")], "doc_id int, text string, lang string")
    score = {r.text: r.score for r in toxicity.score_toxicity(insults, model).collect()}
    assert sum(score[f"zorgle{k} w1 w2"] > score[f"kindly{k} w1 w2"] for k in range(100)) >= 95


def test_quality_on_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    rows = spark.read.parquet(f"{tables}/documents.parquet").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    rows = quality.with_statistics(rows)
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train_quality(rows.where(~held))
    out = quality.score_quality(rows.where(held), model).select("quality", "score").toPandas()
    rank = out["score"].rank()
    good = out["quality"] == 1
    auc = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert auc > 0.85, auc
    odd = quality.with_statistics(spark.createDataFrame([(None, "x"), ("", "y")], "text string, score string"))
    assert len({r.score for r in quality.score_quality(odd, model).collect()}) == 1
    assert quality.score_quality(rows.limit(0), quality.train_quality(rows.limit(0))).count() == 0
