"""Connected components of a graph that lies in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every node but the roots of the graph with edges ``a, b``.

    Nodes may be numbers or texts. The root of a component is its smallest node. Rounds of two steps turn
    every component into a star: each node first links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Their
    number grows with the logarithm of the graph.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(smaller.unionAll(lowest.toDF("a", "b")).distinct(), "components")
        # in a star every node either has one edge down or is the root
        ends = edges.selectExpr("a AS node", "1 AS down", "0 AS up").unionAll(edges.selectExpr("b AS node", "0 AS down", "1 AS up"))
        if ends.groupBy("node").agg((F.sum("down") + F.max("up")).alias("roles")).where("roles > 1").isEmpty():
            return edges.toDF("id", "root")
