"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import stored


def connected(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``edges`` (a, b).

    Alternates two steps until nothing moves: every node points its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Both keep components whole, and paths shrink by half or more each time.
    Edges stay as few as they are, and nothing but their count and checksum
    reaches the driver.
    """
    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        """``pairs`` lists each node's neighbours; re-point them to the smallest."""
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = pairs.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(star(star(both, True).where("a > b").distinct(), False).where("a > b").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        before = now
