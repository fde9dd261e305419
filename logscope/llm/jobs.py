"""The text-corpus operators applied to whole tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
that folder and returns one row per document, page or conversation, with
digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import bpe, collocations, licenses, near_duplicates, phrase_index, quality, sharding, substrings, toxicity, url_blocks
from logscope.sources.tables import read_table
from logscope.workspace import Scratch

PAGE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]

LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

SHARDS = {f"shard-{i:03d}": 1 for i in range(128)}


def _words_digest(text: Column) -> Column:
    """SHA-256 of the words joined by single spaces."""
    joined = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return F.sha2(joined, 256)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document once passages of 35 words or more that occur twice are cut."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = substrings.remove_repeats(docs, window=35)
    return cut.select("doc_id", "n_words", "n_removed", _words_digest(F.col("text")).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least 75 percent alike."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, shingle=5, percent=75)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by host and path rules and by links between addresses."""
    pages = read_table(spark, tables_dir, "pages")
    return url_blocks.judge_pages(pages, url_blocks.address_links(pages), PAGE_RULES)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the word-level vocabulary in ``TOKENIZER_DIR``, and decoded again."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, in runs of 13 words; from a twentieth on it is contaminated."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = phrase_index.find_contamination(docs, read_table(spark, tables_dir, "benchmark"), window=13)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), phrase_index.is_contaminated().alias("contaminated"), "near_ids",
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, whole, with its training shard out of 128 equal ones."""
    return sharding.place(read_table(spark, tables_dir, "documents"), "doc_id", SHARDS)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), size=2000, least=10, share=50)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document; ``score`` is the worth of the surest one."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = licenses.scan_licenses(docs, LICENSE_PHRASES)
    places, sure = F.col("stated.at"), F.when(F.size("stated") > 0, 1.0).otherwise(0.0)
    return found.select(
        "doc_id", "n_words", F.size("stated").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("stated.label")), ",").alias("base_labels"), F.array_join(licenses.labels_of(), ",").alias("labels"),
        F.greatest(sure, F.array_max("notices.worth")).alias("score"),
    )


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two folds out of three."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, tables_dir, "labels").where(_fold(3) != 1)
    model = toxicity.train_toxicity(toxicity.labelled_sample(docs, labels))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds out of five."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    stats = Scratch(spark, "quality").save("stats", quality.with_statistics(docs))
    labels = read_table(spark, tables_dir, "labels").where(_fold(5) != 0).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = quality.train_quality(stats.join(labels, "doc_id"))
    scored = quality.score_quality(stats, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
