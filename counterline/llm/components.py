"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from counterline.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of ``links`` (a, b) is connected to.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones.  The pairs turn into one star per component in a number of
    rounds that grows with the logarithm of its size.  Each round is written before the next starts.
    Minima are combined before the shuffle, and rows of a hub stay separate rows, so no component
    gathers in one task.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    seen = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
        pairs = stored(small.select("p.*").where("a <> b").distinct(), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select("b", "b")).distinct()
