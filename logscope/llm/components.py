"""Connected components of a large graph, by star contraction.

Each pass links every node to the least node it can see, first among greater
neighbours, then among lesser ones. Chains halve with each pass, so a handful
of passes is enough. A hub with a third of all edges is combined before its
shuffle, and no group of neighbours is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.workspace import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """``node long, component long`` for every node of ``edges`` (``a long, b long``).

    ``component`` is the least node of the component; that node has a row too.
    Direction, repeats, loops and nulls do not matter.
    """
    pair = edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    links = scratch.save(f"{name}-0", pair)
    turn = 0
    while True:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.first("hi")).alias("least"))
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        root = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = large.join(root, "hi").select(F.explode(F.array(F.struct("hi", F.col("root").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("e")).select("e.*").where("hi <> lo").distinct()
        turn += 1
        after = scratch.save(f"{name}-{turn}", small)
        scratch.drop(f"{name}-{turn - 1}")
        links = after
        # done when every node has one link, to a node that has none itself
        ends = links.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up = 1 and down = 1)").isEmpty():
            break
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
