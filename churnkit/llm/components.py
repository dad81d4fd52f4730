"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.shared import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``edges`` (a, b).

    Alternates two steps that keep components as they are: each node links its larger neighbours
    to its smallest one (large star), then its smaller neighbours (small star). Chains shrink to
    stars in a number of steps that grows with the logarithm of their length.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    stars = materialise(edges.where("a != b").select(high.alias("node"), low.alias("to")).distinct(), "links")
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = both.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = large.where("node != to").distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to"))
        )).alias("x")).select("x.*").where("node != to").distinct()
        last, stars = stars, materialise(small, "links")
        same = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if same(last) == same(stars):
            break
    centres = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return stars.select("node", F.col("to").alias("component")).unionByName(centres)
