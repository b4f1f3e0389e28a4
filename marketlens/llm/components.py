"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.texts import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component: rows (``node``, ``root``), roots left out.

    ``edges`` has two columns of one ordered type.  Each pass links all
    neighbours of a node to the smallest of them, first upwards, then
    downwards, and writes the edges left; after a few passes (logarithmic in
    practice) every component is a star.  Minima are combined before shuffles,
    and nothing but a checksum reaches the driver.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct())
        edges = written(small, "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now
