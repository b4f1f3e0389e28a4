"""Analyses of the order book: what is bought together, what changed, what is under way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.changes import table_changes
from marketlens.operators.pairs import count_pairs
from marketlens.plans.orders import CURRENT_ORDERS_SQL, ORDER_COLUMNS, current_orders
from marketlens.sources.tables import read_table


def bought_together(orders: DataFrame, k: int = 3, status: str = "Approved") -> DataFrame:
    """For every product the ``k`` others that most of its customers also bought.

    Works on current orders; ties go to the smaller product id.
    """
    pairs = count_pairs(orders.where(F.col("order_status") == status), "customer_id", "product_id")
    both_ways = pairs.select(F.col("baskets").alias("customers"), F.inline(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))))
    order = Window.partitionBy("product_id").orderBy(F.desc("customers"), "other_product_id")
    return (both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("product_id", "rank", "other_product_id", "customers"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three companions of every product, for cross-selling."""
    return bought_together(current_orders(read_table(spark, data_dir, "market_orders")))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, product_id FROM ({CURRENT_ORDERS_SQL})
           WHERE order_status = 'Approved' AND customer_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other_product_id) AS rank FROM p)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, customers FROM r WHERE rank <= 3
"""


def book_at(feed: DataFrame, time: str, left_out: str = "Cancel") -> DataFrame:
    """The orders as they stood just before ``time``, without those of status ``left_out``."""
    known = feed.where(F.col("updated_at") < F.lit(time).cast("timestamp_ntz"))
    return current_orders(known).where(~F.col("order_status").eqNullSafe(F.lit(left_out)))


def order_changes(feed: DataFrame, start: str, end: str) -> DataFrame:
    """Orders added to, removed from or changed in the order book from ``start`` to ``end``."""
    compared = [c for c in ORDER_COLUMNS if c not in ("order_id", "updated_at")]
    changes = table_changes(book_at(feed, start), book_at(feed, end), ["order_id"], compared)
    return changes.select(
        "order_id", "change", "changed_columns", F.col("old.order_status").alias("old_status"),
        F.col("new.order_status").alias("new_status"), F.col("old.order_amount").alias("old_amount"),
        F.col("new.order_amount").alias("new_amount"))


def order_changes_between_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the order book moved in June 2024."""
    return order_changes(read_table(spark, data_dir, "market_orders"), "2024-06-01", "2024-07-01")


def _book_sql(time: str) -> str:
    known = f"(SELECT * FROM market_orders WHERE updated_at < TIMESTAMP '{time}')"
    return f"SELECT * FROM ({CURRENT_ORDERS_SQL.replace('market_orders', known)}) WHERE order_status IS DISTINCT FROM 'Cancel'"


ORDER_CHANGES_BETWEEN_DATES_SQL = f"""
WITH o AS ({_book_sql('2024-06-01')}), n AS ({_book_sql('2024-07-01')}),
j AS (SELECT coalesce(o.order_id, n.order_id) AS order_id,
        CASE WHEN o.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        concat_ws(',', {', '.join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END"
                                  for c in ORDER_COLUMNS if c not in ('order_id', 'updated_at'))}) AS names,
        o.order_status AS old_status, n.order_status AS new_status, o.order_amount AS old_amount, n.order_amount AS new_amount
      FROM o FULL JOIN n ON o.order_id = n.order_id)
SELECT order_id, change, CASE WHEN change = 'changed' THEN names END AS changed_columns,
  old_status, new_status, old_amount, new_amount FROM j WHERE change <> 'changed' OR names <> ''
"""


def in_transit_per_day(orders: DataFrame, status: str = "Approved") -> DataFrame:
    """Orders of ``status`` placed, shipped and still under way at the end of every calendar day.

    Every order adds one on the day it is placed and takes one off on the day
    it is shipped.  These steps are summed per day first, so the running total
    sees one row per calendar day, however many orders there are.  Orders
    shipped before they were placed are left out; days without orders are not.
    """
    known = orders.where((F.col("order_status") == status) & F.col("order_date").isNotNull()
                         & ~F.coalesce(F.col("shipment_date") < F.col("order_date"), F.lit(False)))
    amount = F.coalesce("order_amount", F.lit(0)).cast("long")
    steps = (known.select(F.inline(F.array(
        F.struct(F.to_date("order_date").alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("sent"), amount.alias("amount")),
        F.struct(F.to_date("shipment_date").alias("day"), F.lit(0).alias("placed"), F.lit(1).alias("sent"), (-amount).alias("amount")))))
        .where("day IS NOT NULL").groupBy("day")
        .agg(F.sum("placed").alias("ordered"), F.sum("sent").alias("shipped"), F.sum("amount").alias("amount")))
    days = (steps.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
            .select(F.explode(F.sequence("first", "last")).alias("day")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(steps, "day", "left").na.fill(0).select(
        "day", "ordered", "shipped", F.sum(F.col("ordered") - F.col("shipped")).over(so_far).alias("in_transit"),
        F.sum("amount").over(so_far).alias("amount_in_transit"))


def daily_orders_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and amount of approved orders under way at the end of each day."""
    return in_transit_per_day(current_orders(read_table(spark, data_dir, "market_orders")))


DAILY_ORDERS_IN_TRANSIT_SQL = f"""
WITH o AS (SELECT CAST(order_date AS DATE) AS placed, CAST(shipment_date AS DATE) AS sent, order_amount
           FROM ({CURRENT_ORDERS_SQL}) WHERE order_status = 'Approved' AND (shipment_date IS NULL OR shipment_date >= order_date)),
d AS (SELECT CAST(unnest(generate_series(min(placed), greatest(max(placed), max(sent)), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(*) FILTER (WHERE placed = day) AS ordered, count(*) FILTER (WHERE sent = day) AS shipped,
  count(*) FILTER (WHERE placed <= day AND (sent IS NULL OR sent > day)) AS in_transit,
  CAST(coalesce(sum(order_amount) FILTER (WHERE placed <= day AND (sent IS NULL OR sent > day)), 0) AS BIGINT) AS amount_in_transit
FROM d CROSS JOIN o GROUP BY day
"""
