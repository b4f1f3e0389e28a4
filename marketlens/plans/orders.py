"""Online orders: the current-orders table and the customer reports on it.

``market_orders`` is a change feed with one row per order version.  Every
report works on the *current state*: the latest version of each order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.ranks import value_counts_with_offsets
from marketlens.operators.relational import (attach_one_row, best_by, keep_equal_to_global,
                                             latest_per_key)
from marketlens.session import fresh_work_dir
from marketlens.sources.merge_table import merge_into, read_merged
from marketlens.sources.tables import SCHEMAS, read_table

ORDER_COLUMNS = [f.name for f in SCHEMAS["market_orders"].fields]
# Version order: newest update first, then status, shipment, customer, amount.
VERSION_ORDER = ["updated_at", "order_status", "shipment_date", "customer_id", "order_amount"]


def current_orders(feed: DataFrame) -> DataFrame:
    """Latest version of every order; independent of row order and repeats."""
    return latest_per_key(feed.select(*ORDER_COLUMNS), ["order_id"], VERSION_ORDER)


CURRENT_ORDERS_SQL = """
SELECT order_id, customer_id, product_id, order_date, shipment_date, order_amount,
       order_status, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        updated_at DESC, order_status DESC NULLS LAST, shipment_date DESC NULLS LAST,
        customer_id DESC NULLS LAST, order_amount DESC NULLS LAST,
        product_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
      FROM market_orders)
WHERE rn = 1
"""


def upsert_current_orders(changes: DataFrame, table_path: str, batch_id: int) -> None:
    """Merge a batch of order versions into the current-orders table at ``table_path``.

    Keeps the greatest version per order id, so older versions arriving late
    never win and running a batch again leaves the table unchanged.
    """
    merge_into(changes.select(*ORDER_COLUMNS), table_path, batch_id, ["order_id"], VERSION_ORDER)


def read_current_orders(spark: SparkSession, table_path: str) -> DataFrame:
    return read_merged(spark, table_path, SCHEMAS["market_orders"], ["order_id"], VERSION_ORDER)


def orders_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole order feed into a fresh current-orders table and read it."""
    table = os.path.join(fresh_work_dir(spark, "current-orders"), "orders")
    upsert_current_orders(read_table(spark, data_dir, "market_orders"), table, 0)
    return read_current_orders(spark, table)


def _wait_micros():
    return F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("shipment_date"))


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers").select(
        F.col("shopper_id").alias("customer_id"), "name")


def longest_waits(orders: DataFrame, shoppers: DataFrame, status: str = "Approved") -> DataFrame:
    """Distinct names on the orders of ``status`` that waited longest (ties kept)."""
    approved = (orders.where((F.col("order_status") == status)
                             & F.col("order_date").isNotNull()
                             & F.col("shipment_date").isNotNull())
                .withColumn("wait", _wait_micros()))
    longest = keep_equal_to_global(approved, "wait", "max")
    return longest.join(shoppers, "customer_id", "left").select("name").distinct()


def longest_wait_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_orders(read_table(spark, data_dir, "market_orders"))
    return longest_waits(cur, _names(spark, data_dir))


LONGEST_WAIT_CUSTOMERS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
a AS (SELECT *, epoch_us(shipment_date) - epoch_us(order_date) AS wait FROM cur
      WHERE order_status = 'Approved' AND order_date IS NOT NULL AND shipment_date IS NOT NULL)
SELECT DISTINCT s.name FROM a LEFT JOIN shoppers s ON s.shopper_id = a.customer_id
WHERE a.wait = (SELECT max(wait) FROM a)
"""


def most_active(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customers (NULL id as one group) tied on the most orders."""
    per = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.avg(_wait_micros()) / 1_000_000.0).alias("avg_wait_seconds"),
        F.sum("order_amount").cast("bigint").alias("total_amount"))
    top = keep_equal_to_global(per, "orders", "max")
    return (top.join(shoppers, "customer_id", "left")
            .select("customer_id", "name", "orders", "avg_wait_seconds", "total_amount")
            .orderBy(F.col("total_amount").desc()))


def most_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_orders(read_table(spark, data_dir, "market_orders"))
    return most_active(cur, _names(spark, data_dir))


MOST_ACTIVE_CUSTOMERS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
g AS (SELECT customer_id, count(*) AS orders,
        avg(epoch_us(shipment_date) - epoch_us(order_date)) / 1000000.0 AS avg_wait_seconds,
        CAST(sum(order_amount) AS BIGINT) AS total_amount
      FROM cur GROUP BY customer_id)
SELECT g.customer_id, s.name, g.orders, g.avg_wait_seconds, g.total_amount
FROM g LEFT JOIN shoppers s ON s.shopper_id = g.customer_id
WHERE g.orders = (SELECT max(orders) FROM g)
ORDER BY total_amount DESC
"""


def problem_customers(orders: DataFrame, shoppers: DataFrame, late_days: int = 5) -> DataFrame:
    """Late (approved, shipped after more than ``late_days``) and cancelled orders.

    One row per known customer; orders without a customer give separate
    late and cancelled rows, as an outer join of the two counts would.
    """
    late = ((F.col("order_status") == "Approved")
            & (_wait_micros() > late_days * 86_400 * 1_000_000))
    cancelled = F.col("order_status") == "Cancel"
    flagged = (orders.withColumn("_late", F.coalesce(late, F.lit(False)))
               .withColumn("_cancel", cancelled)
               .where(F.col("_late") | F.col("_cancel"))
               .withColumn("_kind", F.when(F.col("customer_id").isNull(), F.col("_late"))))
    per = flagged.groupBy("customer_id", "_kind").agg(
        F.count_if("_late").alias("late"), F.count_if("_cancel").alias("cancelled"),
        F.sum("order_amount").cast("bigint").alias("amount"))
    return (per.join(shoppers, "customer_id", "left")
            .select("customer_id", "name", "late", "cancelled", "amount")
            .orderBy(F.col("amount").desc()))


def problem_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_orders(read_table(spark, data_dir, "market_orders"))
    return problem_customers(cur, _names(spark, data_dir))


PROBLEM_ORDERS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
f AS (SELECT *, coalesce(order_status = 'Approved'
          AND epoch_us(shipment_date) - epoch_us(order_date) > 432000000000, false) AS is_late,
        order_status = 'Cancel' AS is_cancel FROM cur),
l AS (SELECT customer_id, count(*) AS late, sum(order_amount) AS amount FROM f WHERE is_late
      GROUP BY customer_id),
c AS (SELECT customer_id, count(*) AS cancelled, sum(order_amount) AS amount FROM f
      WHERE is_cancel GROUP BY customer_id),
j AS (SELECT coalesce(l.customer_id, c.customer_id) AS customer_id,
        coalesce(l.late, 0) AS late, coalesce(c.cancelled, 0) AS cancelled,
        CAST(coalesce(l.amount, 0) + coalesce(c.amount, 0) AS BIGINT) AS amount
      FROM l FULL JOIN c ON l.customer_id = c.customer_id)
SELECT j.customer_id, s.name, j.late, j.cancelled, j.amount
FROM j LEFT JOIN shoppers s ON s.shopper_id = j.customer_id
ORDER BY amount DESC
"""


def category_sales(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Amount per category, its best product name and the best category.

    Unsold categories keep a NULL amount, and NULL amounts rank first when
    choosing the best category and product, as ``ORDER BY ... DESC`` does in
    databases that sort NULLs first.  Tied best categories repeat each row.
    """
    sold = (products.select("product_id", "name", "category")
            .join(orders.select("product_id", "order_amount"), "product_id", "left"))
    per_name = sold.groupBy("category", "name").agg(
        F.sum("order_amount").cast("bigint").alias("amount"))
    per_cat = per_name.groupBy("category").agg(
        F.sum("amount").cast("bigint").alias("category_amount"),
        F.min_by("name", F.struct(F.col("amount").isNotNull(), -F.col("amount"),
                                  F.col("name").isNull(), F.col("name"))).alias("top_product"))
    stats = per_cat.agg(F.count_if(F.col("category_amount").isNull()).alias("_nulls"),
                        F.max("category_amount").alias("_max"))
    best = (attach_one_row(per_cat, stats)
            .where(F.when(F.col("_nulls") > 0, F.col("category_amount").isNull())
                   .otherwise(F.col("category_amount") == F.col("_max")))
            .agg(F.collect_list(F.struct(F.col("category").alias("c"))).alias("_best")))
    return (attach_one_row(per_cat, best)
            .select("category", "category_amount",
                    F.explode("_best.c").alias("best_category"), "top_product"))


def category_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_orders(read_table(spark, data_dir, "market_orders"))
    return category_sales(read_table(spark, data_dir, "products"), cur)


CATEGORY_SALES_REPORT_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
s AS (SELECT p.category, p.name, o.order_amount FROM products p
      LEFT JOIN cur o ON o.product_id = p.product_id),
n AS (SELECT category, name, CAST(sum(order_amount) AS BIGINT) AS amount FROM s
      GROUP BY category, name),
c AS (SELECT category, CAST(sum(amount) AS BIGINT) AS category_amount,
        arg_min(name, (amount IS NOT NULL, -amount, name IS NULL, name)) AS top_product
      FROM n GROUP BY category),
b AS (SELECT category AS best_category FROM c
      WHERE CASE WHEN (SELECT count(*) FILTER (WHERE category_amount IS NULL) FROM c) > 0
                 THEN category_amount IS NULL
                 ELSE category_amount = (SELECT max(category_amount) FROM c) END)
SELECT c.category, c.category_amount, b.best_category, c.top_product FROM c, b
"""


def category_ranking(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Categories ranked by sales, with their share and best-selling product name.

    Unsold categories and products never win.  Orders are summed per product
    before they meet the products, and ranks come from counts of amounts, so
    neither a popular product nor many categories end up in one task.
    """
    amounts = orders.groupBy("product_id").agg(F.sum("order_amount").alias("_sum"))
    per_name = (products.select("product_id", "name", "category").join(amounts, "product_id", "left")
                .groupBy("category", "name").agg(F.sum("_sum").cast("bigint").alias("_sold")))
    sold = F.col("_sold")
    per_cat = per_name.groupBy("category").agg(
        F.sum(sold).cast("bigint").alias("amount"),
        F.min_by("name", F.when(sold.isNotNull(), F.struct(-sold, F.col("name").isNull(), F.col("name"))))
        .alias("top_product"),
        F.max(sold).alias("top_product_amount"))
    places = value_counts_with_offsets(per_cat.select((-F.col("amount")).alias("_less")), [], "_less").select(
        (-F.col("_less")).alias("_amount"), F.col("before").alias("_above"))
    totals = per_cat.agg(F.count("amount").alias("_with_orders"), F.sum("amount").alias("_total"))
    return (attach_one_row(per_cat.join(places, F.col("amount") == F.col("_amount"), "left"), totals)
            .select("category", "amount",
                    (1 + F.coalesce("_above", "_with_orders")).cast("int").alias("rank"),
                    F.try_divide(F.col("amount").cast("double"), F.col("_total").cast("double")).alias("share"),
                    "top_product", "top_product_amount"))


def category_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_orders(read_table(spark, data_dir, "market_orders"))
    return category_ranking(read_table(spark, data_dir, "products"), cur)


CATEGORY_REVENUE_RANKING_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
n AS (SELECT p.category, p.name, sum(o.order_amount) AS amount FROM products p
      LEFT JOIN cur o ON o.product_id = p.product_id GROUP BY p.category, p.name),
c AS (SELECT category, CAST(sum(amount) AS BIGINT) AS amount FROM n GROUP BY category),
t AS (SELECT DISTINCT ON (category) category, name, CAST(amount AS BIGINT) AS amount FROM n
      WHERE amount IS NOT NULL ORDER BY category, amount DESC, name NULLS LAST)
SELECT c.category, c.amount, CAST(rank() OVER (ORDER BY c.amount DESC NULLS LAST) AS INTEGER) AS rank,
  c.amount / nullif(sum(c.amount) OVER (), 0) AS share,
  t.name AS top_product, t.amount AS top_product_amount
FROM c LEFT JOIN t ON c.category IS NOT DISTINCT FROM t.category
"""


def wait_by_status(orders: DataFrame) -> DataFrame:
    """Orders and waits (whole seconds) per status as stored."""
    wait = F.timestamp_diff("SECOND", F.col("order_date"), F.col("shipment_date"))
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(wait).alias("avg_wait_seconds"),
        F.min(wait).alias("min_wait_seconds"), F.max(wait).alias("max_wait_seconds"))


def order_wait_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return wait_by_status(current_orders(read_table(spark, data_dir, "market_orders")))


ORDER_WAIT_BY_STATUS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
w AS (SELECT order_status, date_diff('second', order_date, shipment_date) AS wait FROM cur)
SELECT order_status, count(*) AS orders, avg(wait) AS avg_wait_seconds,
       min(wait) AS min_wait_seconds, max(wait) AS max_wait_seconds
FROM w GROUP BY order_status
"""

# Statuses the order feed is expected to carry, exactly as written.
ORDER_STATUSES = ["Approved", "Pending", "Cancel"]
QUALITY_CHECKS = ["repeated_rows", "unexpected_status", "null_customer", "unknown_customer",
                  "unknown_product", "null_shipment_approved"]


def feed_quality(feed: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of repeated rows, odd statuses, dangling references and gaps."""
    known_c = shoppers.select(F.col("shopper_id").alias("customer_id"),
                              F.lit(True).alias("_known_c")).dropDuplicates(["customer_id"])
    known_p = products.select("product_id", F.lit(True).alias("_known_p")).dropDuplicates(
        ["product_id"])
    rows = (feed.join(known_c, "customer_id", "left").join(known_p, "product_id", "left"))
    whole = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    totals = rows.agg(
        (F.count(F.lit(1)) - F.count_distinct(whole)).alias("repeated_rows"),
        F.count_if(~F.col("order_status").isin(ORDER_STATUSES)
                   | F.col("order_status").isNull()).alias("unexpected_status"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("_known_c").isNull())
        .alias("unknown_customer"),
        F.count_if(F.col("_known_p").isNull()).alias("unknown_product"),
        F.count_if((F.col("order_status") == "Approved") & F.col("shipment_date").isNull())
        .alias("null_shipment_approved"))
    pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows"))
                      for c in QUALITY_CHECKS])
    return totals.select(F.inline(pairs))


def order_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality(read_table(spark, data_dir, "market_orders"),
                        read_table(spark, data_dir, "shoppers"),
                        read_table(spark, data_dir, "products"))


ORDER_FEED_QUALITY_SQL = """
SELECT 'repeated_rows' AS "check",
  (SELECT count(*) FROM market_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_orders))
  AS rows
UNION ALL SELECT 'unexpected_status', count(*) FROM market_orders
  WHERE order_status IS NULL OR order_status NOT IN ('Approved', 'Pending', 'Cancel')
UNION ALL SELECT 'null_customer', count(*) FROM market_orders WHERE customer_id IS NULL
UNION ALL SELECT 'unknown_customer', count(*) FROM market_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT shopper_id FROM shoppers
                                                         WHERE shopper_id IS NOT NULL)
UNION ALL SELECT 'unknown_product', count(*) FROM market_orders
  WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'null_shipment_approved', count(*) FROM market_orders
  WHERE order_status = 'Approved' AND shipment_date IS NULL
"""
