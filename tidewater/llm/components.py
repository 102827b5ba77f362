"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the smallest node it reaches.

    In each round every node links its larger neighbours, then its smaller
    ones, to the smallest node around (large-star and small-star), until each
    component is one star.  The number of edges never grows, and a node with
    many neighbours is summed up before it is shuffled.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        ends = F.explode(F.array("a", "b"))
        small = large.join(least, "a").select(ends.alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        after = stored(small, "edges")
        # Done when every node has one edge and no node is both an end and a centre.
        open_ends = after.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).count() \
            + after.join(after.select(F.col("b").alias("c")).distinct(), F.col("a") == F.col("c"), "left_semi").limit(1).count()
        edges = after
        if not open_ends:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(edges.select("b", "b").distinct())
