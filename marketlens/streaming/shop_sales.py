"""Daily units and line counts per shop, kept current as sales lines stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import fresh_work_dir
from marketlens.sources.merge_table import BATCH, merge_into, read_merged, stream_table
from marketlens.sources.tables import SCHEMAS

DAILY_TOTALS = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("shopnumber", T.LongType()),
    T.StructField("lines", T.LongType()), T.StructField("units", T.LongType())])


def daily_totals(lines: DataFrame) -> DataFrame:
    """Lines and units per (date, shop); the same aggregate in batch and stream."""
    return lines.groupBy("date", "shopnumber").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("bigint").alias("units"))


def start_daily_sales_stream(lines: DataFrame, table_path: str, checkpoint: str,
                             available_now: bool = True):
    """Aggregate streaming sales lines per day and shop into ``table_path``.

    The running totals live in Spark's state store (checkpointed), and every
    micro-batch emits only the (date, shop) rows it changed ("update" mode),
    each with its full new total.  Late lines therefore update their own
    date however late they come; no watermark is set because the daily
    table must stay exact, and its state is one row per date and shop.  The
    merge into the table keeps the row of the latest batch, so a replayed
    batch writes the same totals again instead of adding them twice.
    """
    totals = daily_totals(lines)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, table_path, batch_id, ["date", "shopnumber"], [])

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_sales(spark: SparkSession, table_path: str) -> DataFrame:
    return read_merged(spark, table_path, DAILY_TOTALS, ["date", "shopnumber"], [BATCH])


def shop_daily_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales lines into a fresh daily table and read it."""
    work = fresh_work_dir(spark, "shop-sales-stream")
    table = os.path.join(work, "daily")
    lines = stream_table(spark, data_dir, "shop_sales", SCHEMAS["shop_sales"])
    start_daily_sales_stream(lines, table, os.path.join(work, "checkpoint")).awaitTermination()
    return read_daily_sales(spark, table)


SHOP_DAILY_SALES_STREAM_SQL = """
SELECT date, shopnumber, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS units
FROM shop_sales GROUP BY date, shopnumber
"""
