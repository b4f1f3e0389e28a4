"""Shop sales as a checked daily mart, and a forecast of each shop's demand."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.relational import attach_one_row
from marketlens.session import fresh_work_dir
from marketlens.sources.tables import read_table, write_table


def one_row_per_key(dimension: DataFrame, key: str, prefix: str) -> DataFrame:
    """Each key once, with its number of different rows as ``_<prefix>_rows`` and the values of one of them."""
    rest = [c for c in dimension.columns if c != key]
    return (dimension.distinct().groupBy(key)
            .agg(F.count(F.lit(1)).alias(f"_{prefix}_rows"), F.max(F.struct(*rest)).alias("_row"))
            .select(key, f"_{prefix}_rows", *[F.col(f"_row.{c}").alias(c) for c in rest]))


def check_lines(sales: DataFrame, shops: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales line once, with city, category and price, and the ``rules`` it breaks."""
    goods = one_row_per_key(products, "product_id", "good").withColumnRenamed("product_id", "id_good")
    lines = (sales.join(goods.select("id_good", "_good_rows", "category", "price"), "id_good", "left")
             .join(one_row_per_key(shops, "shopnumber", "shop").select("shopnumber", "_shop_rows", "city"),
                   "shopnumber", "left"))
    broken: dict[str, Column] = {
        "qty_missing": F.col("qty").isNull(),
        "good_unknown": F.col("_good_rows").isNull(),
        "good_ambiguous": F.col("_good_rows") > 1,
        "price_missing": (F.col("_good_rows") == 1) & F.col("price").isNull(),
        "shop_unknown": F.col("_shop_rows").isNull(),
        "shop_ambiguous": F.col("_shop_rows") > 1,
    }
    rules = F.array_compact(F.array(*[F.when(test, F.lit(rule)) for rule, test in broken.items()]))
    return lines.withColumn("rules", rules).drop("_good_rows", "_shop_rows")


def load_sales_mart(sales: DataFrame, shops: DataFrame, products: DataFrame, out_dir: str) -> dict[str, int]:
    """Write ``out_dir``/sales_mart and ``out_dir``/sales_quarantine; returns the lines in each.

    Both tables are replaced, so running the load again on the same input
    leaves them as they are.  Quarantined lines keep their values and the
    names of all rules they break.
    """
    lines = check_lines(sales, shops, products)
    mart, quarantine = (os.path.join(out_dir, name) for name in ("sales_mart", "sales_quarantine"))
    write_table(lines.where(F.size("rules") > 0).select(*sales.columns, "rules"), quarantine)
    write_table(lines.where(F.size("rules") == 0)
                .groupBy("date", "shopnumber", F.lower("city").alias("city"), F.lower("category").alias("category"))
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"),
                     F.sum(F.col("qty") * F.col("price")).cast("decimal(38,2)").alias("revenue")), mart)
    read = sales.sparkSession.read.parquet
    return {"loaded": read(mart).agg(F.sum("lines")).first()[0] or 0, "quarantined": read(quarantine).count()}


def sales_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all shop sales into a fresh mart and return it."""
    out_dir = fresh_work_dir(spark, "sales-mart")
    load_sales_mart(*(read_table(spark, data_dir, t) for t in ("shop_sales", "shops", "products")), out_dir)
    return spark.read.parquet(os.path.join(out_dir, "sales_mart"))


SALES_MART_LOAD_SQL = """
WITH p AS (SELECT product_id, any_value(category) AS category, any_value(price) AS price
           FROM (SELECT DISTINCT * FROM products) GROUP BY 1 HAVING count(*) = 1),
h AS (SELECT shopnumber, any_value(city) AS city FROM (SELECT DISTINCT * FROM shops) GROUP BY 1 HAVING count(*) = 1)
SELECT date, s.shopnumber, lower(city) AS city, lower(category) AS category, count(*) AS lines,
  CAST(sum(qty) AS BIGINT) AS units, CAST(sum(qty * price) AS DECIMAL(38, 2)) AS revenue
FROM shop_sales s JOIN p ON product_id = id_good JOIN h ON h.shopnumber = s.shopnumber
WHERE qty IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def demand_forecast(sales: DataFrame, ahead: int = 28, history: int = 56) -> DataFrame:
    """Expected units per shop and day for the last ``ahead`` known days (a test) and the ``ahead`` days after.

    The forecast is the shop's mean on that weekday over the ``history`` days
    before, drawn towards its overall mean as far as the differences between
    weekdays could be chance (positive-part James-Stein).  Days without sales
    count as zero.  The test uses only earlier days.  Without any history the
    forecast is 0.  ``ahead`` is a multiple of 7.
    """
    daily = sales.groupBy("shopnumber", "date").agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("units"))
    ends = sales.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    # Two periods to forecast, by the last day known before each.
    periods = ends.select("_first", F.explode(F.array(F.date_sub("_last", ahead), F.col("_last"))).alias("known"))
    weekdays = (periods.where("_first <= known")
                .select("known", F.explode(F.sequence(F.greatest("_first", F.date_sub("known", history - 1)), "known"))
                        .alias("_day"))
                .groupBy("known", F.weekday("_day").alias("weekday")).agg(F.count(F.lit(1)).alias("_days")))
    known = F.array(F.date_sub("_last", ahead), F.col("_last"))
    seen = (attach_one_row(daily, ends).withColumn("known", F.explode(known))
            .where(F.col("date").between(F.date_sub("known", history - 1), F.col("known")))
            .groupBy("shopnumber", "known", F.weekday("date").alias("weekday"))
            .agg(F.sum("units").cast("double").alias("_sum"), F.sum(F.col("units").cast("double") ** 2).alias("_squares")))
    days = (attach_one_row(daily.select("shopnumber").distinct(), ends)
            .select("shopnumber", "_last", F.explode(known).alias("known"))
            .select("shopnumber", "_last", "known",
                    F.explode(F.sequence(F.date_add("known", 1), F.date_add("known", ahead))).alias("day"))
            .withColumn("weekday", F.weekday("day")))
    n, total = F.col("_days"), F.coalesce("_sum", F.lit(0.0))
    means = (days.join(weekdays, ["known", "weekday"], "left").join(seen, ["shopnumber", "known", "weekday"], "left")
             .withColumn("_mean", total / n)
             .withColumn("_noise", F.when(n > 1, (F.coalesce("_squares", F.lit(0.0)) - total * total / n) / (n * (n - 1)))))
    # Every weekday stands in a period equally often, so plain means over its days weigh weekdays alike.
    period = Window.partitionBy("shopnumber", "known")
    level, between = F.avg("_mean").over(period), F.var_pop("_mean").over(period)
    chance = F.coalesce(F.try_divide(F.avg("_noise").over(period) * 4 / 7, between), F.lit(0.0))
    forecast = F.col("_mean") + F.least(chance, F.lit(1.0)) * (level - F.col("_mean"))
    return (means.withColumn("forecast", F.coalesce(forecast, level, F.lit(0.0)))
            .join(daily.withColumnRenamed("date", "day"), ["shopnumber", "day"], "left")
            .select("shopnumber", "day", F.when(F.col("day") <= F.col("_last"), F.coalesce("units", F.lit(0))).alias("units"),
                    "forecast"))


def shop_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four weeks of expected units per shop, after a test on the last four known weeks."""
    return demand_forecast(read_table(spark, data_dir, "shop_sales"))
