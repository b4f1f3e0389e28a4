"""Physical shop sales: day totals, city and category revenue, top goods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.relational import duplicate_keys, top_k_per_group
from marketlens.sources.tables import read_table




def priced_lines(sales: DataFrame, shops: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with shop city and address and product category and price.

    Both dimensions are left-joined, so lines of unknown shops or goods stay
    (with NULLs); a key listed twice in a dimension joins twice.  The
    dimensions are small next to the sales, and adaptive execution turns
    these joins into broadcasts when their measured size allows it.
    """
    return (sales.join(shops.select("shopnumber", "city", "address"), "shopnumber", "left")
            .join(products.select(F.col("product_id").alias("id_good"), "category", "price"),
                  "id_good", "left"))


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "shop_sales"), read_table(spark, data_dir, "shops"),
            read_table(spark, data_dir, "products"))


def day_totals(sales, shops, products, day: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    lines = priced_lines(sales.where(F.col("date") == F.lit(day)), shops, products)
    return (lines.groupBy("shopnumber", "city", "address").agg(
        F.sum("qty").cast("bigint").alias("units"),
        F.sum(F.col("qty") * F.col("price")).cast("decimal(38,2)").alias("revenue"))
        .orderBy("shopnumber"))


def shop_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per shop on 2024-03-15."""
    return day_totals(*_tables(spark, data_dir))


_PRICED_SQL = """
SELECT s.date, s.shopnumber, s.id_good, s.qty, h.city, h.address, p.category, p.price
FROM shop_sales s LEFT JOIN shops h ON h.shopnumber = s.shopnumber
LEFT JOIN products p ON p.product_id = s.id_good
"""

SHOP_DAY_TOTALS_SQL = f"""
SELECT shopnumber, city, address, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(qty * price) AS DECIMAL(38,2)) AS revenue
FROM ({_PRICED_SQL}) l WHERE date = DATE '2024-03-15'
GROUP BY shopnumber, city, address ORDER BY shopnumber
"""

HOME_CATEGORY = "home"


def city_category(sales, shops, products, category: str = HOME_CATEGORY,
                  share: bool = False) -> DataFrame:
    """Revenue per date and city for one category (lower-case match).

    With ``share`` each city's revenue is also divided by the date's total;
    the window runs over the aggregated (date, city) rows only.
    """
    lines = priced_lines(sales, shops, products).where(F.lower("category") == category)
    out = lines.groupBy("date", "city").agg(
        F.sum(F.col("qty") * F.col("price")).cast("decimal(38,2)").alias("revenue"))
    if share:
        total = F.sum("revenue").over(Window.partitionBy("date"))
        out = out.withColumn("share", F.when(total != 0, F.col("revenue").cast("double")
                                             / total.cast("double")))
    return out.orderBy("date", "city")


def city_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_category(*_tables(spark, data_dir))


def city_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_category(*_tables(spark, data_dir), share=True)


CITY_CATEGORY_SALES_SQL = f"""
SELECT date, city, CAST(sum(qty * price) AS DECIMAL(38,2)) AS revenue
FROM ({_PRICED_SQL}) l WHERE lower(category) = 'home' GROUP BY date, city ORDER BY date, city
"""

CITY_CATEGORY_SHARE_SQL = f"""
WITH r AS ({CITY_CATEGORY_SALES_SQL})
SELECT date, city, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY date) <> 0
       THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY date) AS DOUBLE) END
  AS share
FROM r
"""


def top_goods(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` goods with most units per shop and date.

    Units are summed first, so the window sorts one row per good; NULL units
    rank first and ties go to the smaller id.
    """
    units = sales.groupBy("date", "shopnumber", "id_good").agg(F.sum("qty").alias("units"))
    return top_k_per_group(units, ["date", "shopnumber"],
                           [F.col("units").desc_nulls_first(), F.col("id_good")], k
                           ).select("date", "shopnumber", "id_good")


def top_goods_per_shop_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_goods(read_table(spark, data_dir, "shop_sales"))


TOP_GOODS_PER_SHOP_DAY_SQL = """
SELECT date, shopnumber, id_good FROM (
  SELECT date, shopnumber, id_good, row_number() OVER (PARTITION BY date, shopnumber
           ORDER BY sum(qty) DESC NULLS FIRST, id_good) AS rn
  FROM shop_sales GROUP BY date, shopnumber, id_good) WHERE rn <= 3
"""

SEVEROGRAD = "severograd"


def previous_dates(sales, shops, products, city: str = SEVEROGRAD) -> DataFrame:
    """Revenue of each shop and category on its previous date with sales.

    The lag runs over (shop, category) partitions of the aggregated rows,
    which hold one row per date.
    """
    lines = priced_lines(sales, shops, products).where(F.lower("city") == city)
    per = lines.groupBy("date", "shopnumber", "category").agg(
        F.sum(F.col("qty") * F.col("price")).cast("decimal(38,2)").alias("revenue"))
    w = Window.partitionBy("shopnumber", "category").orderBy("date")
    return per.select("date", "shopnumber", "category",
                      F.lag("revenue").over(w).alias("prev_sales"))


def previous_date_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_dates(*_tables(spark, data_dir))


PREVIOUS_DATE_SALES_SQL = f"""
WITH r AS (SELECT date, shopnumber, category, CAST(sum(qty * price) AS DECIMAL(38,2)) AS revenue
           FROM ({_PRICED_SQL}) l WHERE lower(city) = 'severograd'
           GROUP BY date, shopnumber, category)
SELECT date, shopnumber, category,
       lag(revenue) OVER (PARTITION BY shopnumber, category ORDER BY date) AS prev_sales
FROM r
"""


def dimension_check(products: DataFrame, shops: DataFrame) -> DataFrame:
    """Repeated keys of the product and shop dimensions."""
    def dup(df, key, name):
        return duplicate_keys(df, [key]).select(F.lit(name).alias("dimension"),
                                                F.col(key).alias("key_value"), "copies")
    return dup(products, "product_id", "products").unionByName(dup(shops, "shopnumber", "shops"))


def product_dimension_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_check(read_table(spark, data_dir, "products"),
                           read_table(spark, data_dir, "shops"))


PRODUCT_DIMENSION_CHECK_SQL = """
SELECT 'products' AS dimension, product_id AS key_value, count(*) AS copies FROM products
GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'shops', shopnumber, count(*) FROM shops GROUP BY shopnumber HAVING count(*) > 1
"""
