"""Suggestions for searchers: likely spellings and longer phrases, from the popularity of all keys.

Keys are numbered by popularity first, so that work on them moves numbers and
hashes instead of text: the better of two keys is the one with the smaller number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.operators.joins import lookup_join
from logscope.operators.ranges import POPULAR_ORDER
from logscope.operators.ranking import positions
from logscope.workspace import Scratch


def popularity(log: DataFrame, key: str = "key") -> DataFrame:
    """``(place, key, hits)``: every non-empty key, numbered from 0 by hits, ties by code point."""
    hits = log.where(F.col(key) != "").groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("hits"))
    return positions(hits, POPULAR_ORDER, "place").select("place", "key", "hits")


def _print(text: str) -> str:
    """SQL for 128 bits that stand for a text."""
    return f"named_struct('h1', xxhash64({text}), 'h2', xxhash64('+', {text}))"


def spelling_suggestions(log: DataFrame, key: str = "key") -> DataFrame:
    """``(key, hits, suggestion, suggestion_hits)``: for each key the most searched one that is a single edit away.

    An edit inserts, removes or replaces one character (a code point); only keys
    with more hits are suggested, ties going to the smallest by code point. The
    empty key takes no part.

    Keys are indexed by what is left of them without one character. Two keys of
    equal length are an edit apart if they leave the same rest at the same place;
    keys of different length if the rest of one is the other. Each entry only
    looks for the best key of its group, so no pairs are formed within groups. A
    group holds at most one key for each character and place.
    """
    scratch = Scratch(log.sparkSession, "spellings")
    keys = scratch.save("keys", popularity(log, key))
    rest = "concat(substr(key, 1, cut - 1), substr(key, cut + 1))"
    cuts = keys.select("place", "key", F.explode(F.expr("sequence(1, length(key))")).alias("cut"))
    shorter = cuts.select("place", "cut", F.expr(f"xxhash64({rest})").alias("h1"), F.expr(f"xxhash64('+', {rest})").alias("h2"))
    whole = keys.select("place", F.lit(-1).alias("cut"), F.expr("xxhash64(key)").alias("h1"), F.expr("xxhash64('+', key)").alias("h2"))
    same_rest, same_cut = Window.partitionBy("h1", "h2"), Window.partitionBy("h1", "h2", "cut")
    is_whole = F.col("cut") == -1
    # dealt by h1, rows are moved and sorted once for both windows
    replaced = shorter.unionByName(whole).repartition("h1").withColumn("replaced", F.when(~is_whole, F.min("place").over(same_cut)))
    entries = replaced.select(
        "place",
        "replaced",
        F.min(F.when(is_whole, F.col("place"))).over(same_rest).alias("removed"),
        F.when(is_whole, F.min(F.when(~is_whole, F.col("place"))).over(same_rest)).alias("inserted"),
    )
    # most entries have no better key in their group, and go no further
    found = entries.select("place", F.least("replaced", "removed", "inserted").alias("better")).where("better < place")
    best = found.groupBy("place").agg(F.min("better").alias("better"))
    suggested = keys.select(F.col("place").alias("better"), F.col("key").alias("suggestion"), F.col("hits").alias("suggestion_hits"))
    named = lookup_join(best.join(keys, "place"), suggested, "better")
    return named.where("suggestion_hits > hits").select("key", "hits", "suggestion", "suggestion_hits")


def key_refinements(log: DataFrame, size: int = 5, key: str = "key") -> DataFrame:
    """``(key, rank, refinement, hits)``: for each key its ``size`` most searched continuations by further words.

    A continuation is the key, one space, and at least one character other than a
    space; both must have been searched. Each key is listed under all its
    beginnings, and every beginning keeps only its best keys before they are
    brought together, so a common beginning is no heavy group.
    """
    scratch = Scratch(log.sparkSession, "refinements")
    keys = scratch.save("keys", popularity(log, key))
    cuts = "filter(sequence(2, length(key)), i -> substr(key, i, 1) = ' ' and substr(key, i + 1, 1) not in ('', ' '))"
    begins = f"if(length(key) > 2, transform({cuts}, i -> {_print('substr(key, 1, i - 1)')}), array())"
    listed = keys.select("place", F.explode(F.expr(begins)).alias("begin"))
    best = Window.partitionBy("begin").orderBy("place")
    top = listed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
    searched = keys.select("key", F.expr(_print("key")).alias("begin"))
    refined = keys.select("place", F.col("key").alias("refinement"), "hits")
    return top.join(searched, "begin").join(refined, "place").select("key", "rank", "refinement", "hits")
