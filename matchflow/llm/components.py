"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of the edges (a, b) with the smallest node of its component: node, component.

    Alternates large-star and small-star steps: every node hands its larger, then its smaller neighbours
    to the smallest one. Components become stars in a number of rounds that grows with the logarithm of
    their size, and a round never has more rows than there are edges.
    """
    def larger_first(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def print_of(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = stored(larger_first(edges), "component-edges")
    before, now = None, print_of(current)
    while now != before:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        current = stored(larger_first(small), "component-edges")
        before, now = now, print_of(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
