"""Connected components of a graph of links, by stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with, for every linked node.

    ``links`` has the columns ``a`` and ``b``; order and repetition don't
    matter.  Each round hangs a node's larger neighbours on its smallest one,
    then does the same with the smaller neighbours.  Links only move towards
    smaller nodes, and after a number of rounds that is logarithmic in
    practice all hang on the smallest.  Every round is stored, so a lost
    executor repeats one round at most.
    """
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi")
        edges = (small.where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                      .union(least.select("hi", F.col("m").alias("lo"))).distinct().checkpoint())
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(edges.select("lo", "lo").distinct())
