"""Shopper demographics and product keyword pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import contains_any_lower
from marketlens.sources.tables import read_table

# Age bands: young below 21, adult from 21 to 49, old otherwise (unknown age too).
AGE_EDGES = (21, 50)


def buyers_by_age_of(shoppers: DataFrame) -> DataFrame:
    return (shoppers.groupBy("city", "age").agg(F.count(F.lit(1)).alias("buyers"))
            .orderBy(F.col("city"), F.col("buyers").desc()))


def buyers_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers per exact age in each city."""
    return buyers_by_age_of(read_table(spark, data_dir, "shoppers"))


BUYERS_BY_AGE_SQL = """
SELECT city, age, count(*) AS buyers FROM shoppers GROUP BY city, age
ORDER BY city, buyers DESC
"""


def age_band(age: str = "age", edges: tuple[int, int] = AGE_EDGES):
    a = F.col(age)
    return (F.when(a < edges[0], F.lit("young"))
            .when(a < edges[1], F.lit("adult")).otherwise(F.lit("old")))


def buyers_by_age_band_of(shoppers: DataFrame, edges: tuple[int, int] = AGE_EDGES) -> DataFrame:
    return (shoppers.withColumn("age_band", age_band("age", edges))
            .groupBy("city", "age_band").agg(F.count(F.lit(1)).alias("buyers"))
            .orderBy(F.col("city"), F.col("buyers").desc(), F.col("age_band")))


def buyers_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers per age band (young, adult, old) in each city."""
    return buyers_by_age_band_of(read_table(spark, data_dir, "shoppers"))


BUYERS_BY_AGE_BAND_SQL = """
SELECT city, CASE WHEN age < 21 THEN 'young' WHEN age < 50 THEN 'adult' ELSE 'old' END AS age_band,
       count(*) AS buyers
FROM shoppers GROUP BY ALL ORDER BY city, buyers DESC, age_band
"""


def shopper_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way counts of shoppers by gender and education; NULL is a value."""
    return (read_table(spark, data_dir, "shoppers").groupBy("gender", "education")
            .agg(F.count(F.lit(1)).alias("shoppers")))


SHOPPER_PROFILE_COUNTS_SQL = """
SELECT gender, education, count(*) AS shoppers FROM shoppers GROUP BY gender, education
"""


def distinct_per_group_approx(df: DataFrame, by: list[str], value: str, name: str,
                              lg_k: int = 16) -> DataFrame:
    """Distinct ``value`` per group from mergeable HLL sketches (about 0.4% error)."""
    return df.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(name))


def shoppers_per_city_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct shoppers per city (NULL city as its own row)."""
    return distinct_per_group_approx(read_table(spark, data_dir, "shoppers"), ["city"],
                                     "shopper_id", "approx_shoppers")


# Keywords of the price report, matched as lower-case substrings of the name.
PRICE_TERMS = ("hair", "home")


def keyword_average_price_of(products: DataFrame, terms=PRICE_TERMS) -> DataFrame:
    """Mean price per category of matching products, as two-decimal text.

    The mean is rounded half away from zero from the exact sum and count (in
    cents), so no intermediate rounding can move it across a half cent.
    """
    matched = products.where(contains_any_lower("name", terms))
    per = matched.groupBy("category").agg(
        (F.sum("price") * 100).cast("decimal(38,0)").alias("_cents"),
        F.count("price").alias("_n"))
    rounded = F.expr("(abs(_cents) * 2 + _n) div (_n * 2)")
    text = F.format_string("%s%d.%02d",
                           F.when(F.col("_cents") < 0, F.lit("-")).otherwise(F.lit("")),
                           (rounded / 100).cast("long"), rounded % 100)
    return per.select(F.when(F.col("_n") > 0, text).alias("avg_price"), "category")


def keyword_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price per category of products named with 'hair' or 'home'."""
    return keyword_average_price_of(read_table(spark, data_dir, "products"))


KEYWORD_AVERAGE_PRICE_SQL = """
WITH m AS (
  SELECT category, CAST(sum(price) * 100 AS HUGEINT) AS c, count(price) AS n FROM products
  WHERE lower(name) LIKE '%hair%' OR lower(name) LIKE '%home%' GROUP BY category),
r AS (SELECT category, n, c, (abs(c) * 2 + n) // (2 * n) AS q FROM m WHERE n > 0)
SELECT CASE WHEN c < 0 THEN '-' ELSE '' END || CAST(q // 100 AS VARCHAR) || '.'
       || lpad(CAST(q % 100 AS VARCHAR), 2, '0') AS avg_price, category FROM r
UNION ALL SELECT NULL, category FROM m WHERE n = 0
"""
