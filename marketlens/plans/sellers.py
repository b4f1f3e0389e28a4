"""Seller segments, tenure of poor sellers and category pairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.relational import attach_one_row
from marketlens.sources.tables import read_table

EXCLUDED_CATEGORY = "Bedding"
POOR_BELOW = 50000


def _per_seller(sellers: DataFrame, exclude: str = EXCLUDED_CATEGORY) -> DataFrame:
    kept = sellers.where(F.col("category") != exclude)
    return kept.groupBy("seller_id").agg(
        F.count_distinct("category").alias("categories"),
        F.avg("rating").alias("avg_rating"),
        F.sum("revenue").alias("revenue"),
        F.min("date_reg").alias("first_reg"),
        F.min("delivery_days").alias("_min_dd"),
        F.max("delivery_days").alias("_max_dd"))


def segments(sellers: DataFrame, exclude: str = EXCLUDED_CATEGORY,
             threshold: int = POOR_BELOW) -> DataFrame:
    """Multi-category sellers with rating, revenue and a poor/rich segment.

    Revenue of exactly the threshold, and unknown revenue, count as rich.
    """
    per = _per_seller(sellers, exclude).where(F.col("categories") > 1)
    return (per.select("seller_id", "categories", "avg_rating", "revenue",
                       F.when(F.col("revenue") < threshold, F.lit("poor"))
                       .otherwise(F.lit("rich")).alias("segment"))
            .orderBy("seller_id"))


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments(read_table(spark, data_dir, "sellers"))


SELLER_SEGMENTS_SQL = """
SELECT seller_id, count(DISTINCT category) AS categories, avg(rating) AS avg_rating,
       sum(revenue) AS revenue,
       CASE WHEN sum(revenue) < 50000 THEN 'poor' ELSE 'rich' END AS segment
FROM sellers WHERE category <> 'Bedding' GROUP BY seller_id
HAVING count(DISTINCT category) > 1 ORDER BY seller_id
"""


def poor_tenure(sellers: DataFrame, as_of: dt.date = dt.date(2025, 1, 1),
                exclude: str = EXCLUDED_CATEGORY, threshold: int = POOR_BELOW,
                poor_spread: bool = False) -> DataFrame:
    """Whole 30-day months since first registration of poor multi-category sellers.

    ``delivery_spread`` is the spread of delivery days over all sellers of
    the filtered input, or with ``poor_spread`` over the poor ones only,
    attached from a one-row aggregate.
    """
    per = _per_seller(sellers, exclude)
    poor = per.where((F.col("categories") > 1) & (F.col("revenue") < threshold))
    spread = (poor if poor_spread else per).agg(
        (F.max("_max_dd") - F.min("_min_dd")).alias("delivery_spread"))
    months = F.floor(F.datediff(F.lit(as_of), F.col("first_reg")) / 30).cast("bigint")
    return (attach_one_row(poor, spread)
            .select("seller_id", months.alias("months"), "delivery_spread")
            .orderBy("seller_id"))


def poor_seller_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return poor_tenure(read_table(spark, data_dir, "sellers"))


def poor_seller_tenure_poor_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenure report with delivery days compared among poor sellers only."""
    return poor_tenure(read_table(spark, data_dir, "sellers"), poor_spread=True)


POOR_SELLER_TENURE_POOR_SPREAD_SQL = """
WITH s AS (SELECT seller_id, min(date_reg) AS first_reg, min(delivery_days) AS lo, max(delivery_days) AS hi
           FROM sellers WHERE category <> 'Bedding' GROUP BY seller_id
           HAVING count(DISTINCT category) > 1 AND sum(revenue) < 50000)
SELECT seller_id, CAST(floor(date_diff('day', first_reg, DATE '2025-01-01') / 30) AS BIGINT) AS months,
       (SELECT max(hi) - min(lo) FROM s) AS delivery_spread
FROM s ORDER BY seller_id
"""


POOR_SELLER_TENURE_SQL = """
WITH f AS (SELECT * FROM sellers WHERE category <> 'Bedding'),
s AS (SELECT seller_id, count(DISTINCT category) AS categories, sum(revenue) AS revenue,
        min(date_reg) AS first_reg FROM f GROUP BY seller_id)
SELECT seller_id, CAST(floor(date_diff('day', first_reg, DATE '2025-01-01') / 30) AS BIGINT) AS months,
       (SELECT max(delivery_days) - min(delivery_days) FROM f) AS delivery_spread
FROM s WHERE categories > 1 AND revenue < 50000 ORDER BY seller_id
"""


def category_pairs(sellers: DataFrame, since: dt.date = dt.date(2022, 1, 1), n: int = 2,
                   min_revenue: int = 75000, distinct: bool = False) -> DataFrame:
    """Recent sellers with ``n`` category rows and enough revenue, as a name pair.

    With ``distinct`` a category counts once, however often a seller lists it.

    Only two-row sellers qualify by default, so the pair is built from the
    least and greatest category with two scalar aggregates instead of
    collecting each seller's categories into a list.
    """
    per = sellers.groupBy("seller_id").agg(
        (F.countDistinct if distinct else F.count)("category").alias("_rows"), F.min("date_reg").alias("_first"),
        F.sum("revenue").alias("_revenue"),
        F.min("category").alias("_lo"), F.max("category").alias("_hi"),
        *([F.array_join(F.sort_array(F.collect_set("category")), " - ").alias("_set")]
          if n > 2 else []))
    pair = (F.col("_set") if n > 2 else
            F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
            .otherwise(F.concat_ws(" - ", "_lo", "_hi")))
    return (per.where((F.col("_first") >= F.lit(since)) & (F.col("_rows") == n)
                      & (F.col("_revenue") >= min_revenue))
            .select("seller_id", pair.alias("category_pair")))


def seller_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_pairs(read_table(spark, data_dir, "sellers"))


def seller_category_pairs_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pairs of sellers active in exactly two different categories."""
    return category_pairs(read_table(spark, data_dir, "sellers"), distinct=True)


SELLER_CATEGORY_PAIRS_DISTINCT_SQL = """
SELECT seller_id, min(category) || ' - ' || max(category) AS category_pair
FROM sellers GROUP BY seller_id
HAVING min(date_reg) >= DATE '2022-01-01' AND count(DISTINCT category) = 2 AND sum(revenue) >= 75000
"""


SELLER_CATEGORY_PAIRS_SQL = """
SELECT seller_id, array_to_string(list_sort(list_distinct(list(category))), ' - ') AS category_pair
FROM sellers GROUP BY seller_id
HAVING min(date_reg) >= DATE '2022-01-01' AND count(category) = 2 AND sum(revenue) >= 75000
"""
