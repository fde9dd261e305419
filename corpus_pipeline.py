"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a training corpus.

``run(spark, tables_dir)`` reads the ``documents``, ``labels`` and ``benchmark``
tables and applies ``STAGES`` in order. Each stage gets the rows that the one
before it kept, as written to the cluster's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import bpe, near_duplicates, phrase_index, substrings, toxicity
from logscope.sources.tables import read_table
from logscope.workspace import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the ``toxic`` labels does not reject."""
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.train_toxicity(toxicity.labelled_sample(docs.select("doc_id", "text", "lang"), labels))
    return toxicity.score_toxicity(docs, model).where("not toxic").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 75 percent alike."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur twice; ``n_chars`` follows the text."""
    cut = substrings.remove_repeats(docs, window=35)
    return cut.withColumn("n_chars", F.length(F.coalesce("text", F.lit(""))).cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    found = phrase_index.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(~phrase_index.is_contaminated()).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs, scratch = read_table(spark, tables_dir, "documents"), Scratch(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.save(f"stage-{i}", stage(spark, docs, tables_dir))
        if i:
            scratch.drop(f"stage-{i - 1}")
    return docs
