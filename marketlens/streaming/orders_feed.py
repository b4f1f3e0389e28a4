"""Keep the current-orders table up to date from the order change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.orders import read_current_orders, upsert_current_orders
from marketlens.session import fresh_work_dir
from marketlens.sources.merge_table import stream_table
from marketlens.sources.tables import SCHEMAS


def start_current_orders_stream(feed: DataFrame, table_path: str, checkpoint: str,
                                available_now: bool = True):
    """Start a stream that merges every micro-batch of ``feed`` into the table.

    ``feed`` is a streaming DataFrame of order versions.  Progress lives in
    ``checkpoint``; a batch replayed after a failure merges to the same
    table because the merge keeps the greatest version per order.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_current_orders(batch, table_path, batch_id)

    writer = (feed.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def orders_current_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole order feed into a fresh current-orders table and read it."""
    work = fresh_work_dir(spark, "orders-stream")
    table = os.path.join(work, "orders")
    feed = stream_table(spark, data_dir, "market_orders", SCHEMAS["market_orders"])
    start_current_orders_stream(feed, table, os.path.join(work, "checkpoint")).awaitTermination()
    return read_current_orders(spark, table)
