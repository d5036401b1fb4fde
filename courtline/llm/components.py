"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.workspace import RoundState


def connected_components(links: DataFrame, state: RoundState) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node of ``links`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then itself and its smaller neighbours.
    Each keeps the components and brings them closer to stars, whose centre is
    the smallest node. The links of a round are written as a table.
    """
    def star(both: DataFrame) -> DataFrame:
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        return both.join(least.withColumn("least", F.least("a", "least")), "a")

    now = state.keep("links", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a != b").distinct())
    before = None
    while True:
        size = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or size[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = size
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = star(large)
        now = state.keep("links", small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                         .unionByName(small.select("a", F.col("least").alias("b"))).distinct())
