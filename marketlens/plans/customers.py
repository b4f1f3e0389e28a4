"""Customers scored by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.ranks import value_counts_with_offsets
from marketlens.operators.relational import attach_one_row
from marketlens.plans.orders import CURRENT_ORDERS_SQL, current_orders
from marketlens.sources.tables import read_table


def score_limits(rows: DataFrame, value: str, scores: int) -> DataFrame:
    """One row with the smallest value of every score from 2 up, as ``_<value>_<score>``.

    A value's score follows from the share of rows below it, so equal values
    score alike.  A score that ties leave out has the limit of the next one.
    """
    counts = value_counts_with_offsets(rows, [], value)
    total = counts.agg(F.sum("t").alias("_n"))
    scored = attach_one_row(counts, total).withColumn("_score", F.expr(f"1 + {scores} * before div _n"))
    return scored.agg(*[F.min(F.when(F.col("_score") >= s, F.col(value))).alias(f"_{value}_{s}")
                        for s in range(2, scores + 1)])


def value_scores(orders: DataFrame, status: str = "Approved", scores: int = 5) -> DataFrame:
    """Latest order, orders and amount of every customer, each scored from 1 to ``scores``.

    Works on current orders.  Ranks come from distributed value counts, and
    only the few limits between scores are attached to the customers, so
    nothing sorts all customers in one task.
    """
    customers = (orders.where((F.col("order_status") == status) & F.col("customer_id").isNotNull())
                 .groupBy("customer_id").agg(
                     F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"),
                     F.sum("order_amount").alias("amount"))
                 .withColumn("_recency", F.timestamp_diff(
                     "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("last_order"))))
    named = {"_recency": "recency_score", "orders": "frequency_score", "amount": "amount_score"}
    scored = customers
    for value in named:
        scored = attach_one_row(scored, score_limits(customers, value, scores))
    return scored.select("customer_id", "last_order", "orders", "amount", *[
        sum((F.coalesce(F.col(value) >= F.col(f"_{value}_{s}"), F.lit(False)).cast("int")
             for s in range(2, scores + 1)), F.lit(1)).alias(name) for value, name in named.items()])


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with approved orders, scored from 1 to 5 for campaigns."""
    return value_scores(current_orders(read_table(spark, data_dir, "market_orders")))


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH c AS (SELECT customer_id, max(order_date) AS last_order, count(*) AS orders,
             CAST(sum(order_amount) AS BIGINT) AS amount
           FROM ({CURRENT_ORDERS_SQL}) WHERE order_status = 'Approved' AND customer_id IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM c
"""
