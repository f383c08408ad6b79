"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarlens import session


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); component is the smallest node that it reaches.

    Alternating star contraction: each round hangs all neighbours of a node on its smallest one, so the number of
    rounds grows with the logarithm of the graph's size, and no group of neighbours is ever gathered in one place.
    Each round is a written table, so a lost executor costs one round at most."""
    spark = links.sparkSession
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).filter("node > to").distinct()
    before = None
    while True:
        path = session.work_path(spark, "components")
        stars.write.parquet(path)
        stars = spark.read.schema("node long, to long").parquet(path)
        state = stars.agg(F.count("*"), F.sum(F.hash("node", "to").cast("long"))).first()
        if state == before:
            return stars.select("node", F.col("to").alias("component")).unionByName(
                stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            )
        before = state
        ways = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = ways.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        large = ways.join(least, "node").filter("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        large = large.filter("node > to").distinct()
        least = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(least, "node").filter("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        stars = small.unionByName(least.select("node", F.col("low").alias("to"))).distinct()
