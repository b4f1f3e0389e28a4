"""Schemas of the marketplace tables and the readers and writers for them.

Every table is read with its declared schema, so a job never pays for schema
inference and a drifting file fails loudly instead of changing types.  Only
the columns a job selects are read: Parquet column pruning and filter pushdown
happen in the scan because the jobs stay declarative.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DT, _MONEY = T.TimestampNTZType(), T.DateType(), T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "search_log": _schema(
        ("searchid", _L), ("year", _I), ("month", _I), ("day", _I), ("userid", _L),
        ("ts", _TS), ("devicetype", _S), ("deviceid", _L), ("query", _S),
        ("received_at", _TS)),
    "shop_sales": _schema(
        ("date", _DT), ("shopnumber", _L), ("id_good", _L), ("qty", _I)),
    "market_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("product_id", _L),
        ("order_date", _TS), ("shipment_date", _TS), ("order_amount", _I),
        ("order_status", _S), ("updated_at", _TS)),
    "film_events": _schema(
        ("movie", _S), ("type", _S), ("word", _S), ("minutes_in", _D)),
    "shoppers": _schema(
        ("shopper_id", _L), ("name", _S), ("gender", _S), ("age", _I),
        ("education", _S), ("city", _S)),
    "survey_responses": _schema(
        ("customer_id", _L), ("age", _I), ("gender", _S), ("item_purchased", _S),
        ("category", _S), ("purchase_amount_usd", _D), ("color", _S), ("season", _S),
        ("frequency_of_purchases", _S), ("previous_purchases", _I)),
    "products": _schema(
        ("product_id", _L), ("name", _S), ("category", _S), ("price", _MONEY)),
    "sellers": _schema(
        ("seller_id", _L), ("category", _S), ("date_reg", _DT), ("date", _DT),
        ("revenue", _MONEY), ("rating", _I), ("delivery_days", _I)),
    "staff_pay": _schema(
        ("id", _L), ("first_name", _S), ("last_name", _S), ("salary", _I),
        ("industry", _S)),
    "shops": _schema(
        ("shopnumber", _L), ("city", _S), ("address", _S)),
    "delivery_trial": _schema(
        ("order_id", _L), ("experiment_group", _S), ("city", _S),
        ("delivery_time", _D), ("predicted_time", _D)),
    "delivery_assignments": _schema(("order_id", _L), ("assigned_at", _TS)),
    "country_drinks": _schema(
        ("country", _S), ("beer_servings", _I), ("spirit_servings", _I),
        ("wine_servings", _I), ("total_litres_of_pure_alcohol", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str,
             schema: T.StructType | str | None = None) -> DataFrame:
    """Read a CSV export with a header row; quoted text may hold line breaks.

    With a schema the read is a single pass, and a field that does not fit its
    type is an error; without one Spark infers types, which costs an extra pass
    and is meant for exploration only.  Empty fields are NULL.  A file is read
    by one task, so a large export should come in several files.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=True, encoding="UTF-8")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("mode", "FAILFAST").csv(path)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV that :func:`read_csv` reads back unchanged, except that empty text becomes NULL.

    UTF-8 with a header line; text is quoted where needed.
    """
    df.write.options(header=True, escape='"', emptyValue="", encoding="UTF-8", ignoreLeadingWhiteSpace=False,
                     ignoreTrailingWhiteSpace=False, maxRecordsPerFile=rows_per_file).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table, replacing or appending to it.

    ``partition_by`` lays the table out in folders (for example by date) so
    later reads prune whole partitions.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
