"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``, both long).

    The component is its smallest node. Each pass links every node's larger neighbours to its
    smallest one, then every node's smaller neighbours likewise, until only stars are left; passes
    grow with the logarithm of the graph. Every pass is written to the shared folder. Self-links and
    nulls are left out; an empty table gives no rows.
    """
    now = stage(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b"), F.col("b")).distinct())
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "k")
        smaller = larger.join(least, F.col("a") == F.col("k"))
        now = stage(smaller.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                    .union(least.select("k", "m")).distinct(), "components")
