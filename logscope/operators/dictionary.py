"""Key dictionaries: dense ids for keys, encoding, decoding and extension.

A dictionary is a frame ``(key_id long, key string)`` with both columns unique.
Ids are dense from 0 in order of each key's first appearance; that order is
taken from the smallest ``line_id`` of the key, so it is the input order no
matter how files were split. Ids are assigned by :func:`positions`, which ranks
in parallel across range partitions instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.operators.joins import lookup_join
from logscope.operators.ranking import positions

UNKNOWN_KEY = "ERROR"


def first_appearance(log: DataFrame, key: str = "key", order: str = "line_id") -> DataFrame:
    """``(key, first_line_id, hits)``: each distinct key with its first line and line count."""
    return log.groupBy(F.col(key).alias("key")).agg(
        F.min(order).alias("first_line_id"), F.count(F.lit(1)).alias("hits")
    )


def build_dictionary(log: DataFrame, key: str = "key", order: str = "line_id") -> DataFrame:
    """``(key_id, key)``: a dense id from 0 for each distinct key, in first-appearance order."""
    firsts = first_appearance(log, key, order).select("key", "first_line_id")
    placed = positions(firsts, [("first_line_id", True)], "key_id")
    return placed.select("key_id", "key")


def encode_keys(log: DataFrame, dictionary: DataFrame, key: str = "key") -> DataFrame:
    """Replace ``key`` by ``key_id``; every key must be in the dictionary."""
    joined = lookup_join(log.withColumnRenamed(key, "key"), dictionary.select("key", "key_id"), "key")
    return joined.drop("key")


def decode_keys(encoded: DataFrame, dictionary: DataFrame, unknown: str = UNKNOWN_KEY) -> DataFrame:
    """Add ``key`` for each ``key_id``; ids missing from the dictionary decode to ``unknown``."""
    joined = lookup_join(encoded, dictionary.select("key_id", "key"), "key_id", "left")
    return joined.withColumn("key", F.coalesce(F.col("key"), F.lit(unknown)))


def missing_keys(log: DataFrame, dictionary: DataFrame, key: str = "key", order: str = "line_id") -> DataFrame:
    """``(key, hits, first_line_id)`` of log keys that the dictionary lacks (exact match)."""
    firsts = first_appearance(log, key, order)
    return firsts.join(dictionary.select("key"), "key", "left_anti").select("key", "hits", "first_line_id")


def extend_dictionary(
    dictionary: DataFrame, log: DataFrame, key: str = "key", order: str = "line_id"
) -> DataFrame:
    """Old rows unchanged plus new keys with ids after the largest old id, in first-appearance order."""
    fresh = missing_keys(log, dictionary, key, order)
    top = dictionary.agg(F.max("key_id")).first()[0]
    start = -1 if top is None else int(top)
    placed = positions(fresh.select("key", "first_line_id"), [("first_line_id", True)], "_pos")
    added = placed.select((F.col("_pos") + F.lit(start + 1)).alias("key_id"), "key")
    return dictionary.select("key_id", "key").unionByName(added)
