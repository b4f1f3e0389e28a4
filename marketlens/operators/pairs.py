"""Counts of item pairs that occur in the same basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_pairs(baskets: DataFrame, basket: str, item: str, block: int = 1000) -> DataFrame:
    """For every two different items, the number of baskets that hold both.

    Repeated items of a basket count once; rows with a NULL basket or item are
    left out.  Returns ``a``, ``b`` (the larger item) and ``baskets``.  A basket
    of more than about ``block`` items is dealt to blocks, and every two blocks
    meet under a key of their own, so that no task holds all pairs of a basket.
    """
    rows = baskets.select(F.col(basket).alias("_basket"), F.col(item).alias("_item")).dropna().distinct()
    blocks = rows.groupBy("_basket").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks")).where("_blocks > 1")
    dealt = (rows.join(blocks, "_basket", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
             .withColumn("_own", F.pmod(F.xxhash64("_item"), F.col("_blocks")).cast("int")))
    left = dealt.select("_basket", F.col("_own").alias("_i"), F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_j"),
                        F.col("_item").alias("_x"))
    right = dealt.select("_basket", F.explode(F.sequence(F.lit(0), "_own")).alias("_i"), F.col("_own").alias("_j"),
                         F.col("_item").alias("_y"))
    return (left.join(right, ["_basket", "_i", "_j"]).where("_i < _j OR _x < _y")
            .groupBy(F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b"))
            .agg(F.count(F.lit(1)).alias("baskets")))
