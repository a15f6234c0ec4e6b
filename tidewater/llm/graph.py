"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``.  Returns ``node`` and ``root``,
    a row for each node that a link between two different nodes names.  In each
    round all nodes point their neighbours to the smallest one they know, first
    the larger neighbours, then the smaller ones (large-star and small-star,
    Kiveris et al. 2014), until every node points straight to its root.  Only
    a count and a checksum reach the driver.
    """

    def point(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        least = nodes.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        return pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"), F.col("a").alias("own"))

    down = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct(), "graph")
    state = None
    while True:
        both = down.union(down.select("b", "a"))
        large = point(both.where("b > a"), both).select("a", "b").where("a > b").distinct()
        large = stage(large, "graph")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        down = stage(small.select("x.a", "x.b").where("a > b").distinct(), "graph")
        now = down.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
    roots = down.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
