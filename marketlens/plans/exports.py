"""Load CSV exports into typed tables and report what their columns hold."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import clean_double
from marketlens.session import fresh_work_dir
from marketlens.sources.tables import SCHEMAS, read_csv, read_table, write_csv, write_table

EXPORTED = ["survey_responses", "country_drinks", "film_events", "delivery_trial", "products"]
_FRACTIONS = (T.DoubleType, T.FloatType)


def load_export(spark: SparkSession, csv_path: str, table_path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with its column types, write it as a Parquet table and return that.

    Empty fields, quoted or not, and NaN are missing values.  A field that does not fit its type
    stops the load.
    """
    def filled(field: T.StructField) -> Column:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, _FRACTIONS):
            column = clean_double(column)
        elif isinstance(field.dataType, T.StringType):
            column = F.nullif(column, F.lit(""))
        return column.alias(field.name)

    write_table(read_csv(spark, csv_path, schema).select(*map(filled, schema)), table_path)
    return spark.read.schema(schema).parquet(table_path)


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, missing values, distinct values and, for text, characters.

    Every value becomes a (column, value) row, and equal ones are counted before
    the shuffle; one pass serves all columns.  NaN is a missing value.
    """
    def value(field: T.StructField) -> Column:
        plain = F.col(f"`{field.name}`")
        if isinstance(field.dataType, _FRACTIONS):
            plain = clean_double(plain) + F.lit(0.0)  # -0.0 and 0.0 are one value
        return F.struct(F.lit(field.name).alias("column_name"), F.lit(isinstance(field.dataType, T.StringType)).alias("_text"),
                        plain.cast("string").alias("_value"))

    n = F.col("_n")
    return (table.select(F.inline(F.array(*map(value, table.schema.fields)))).groupBy("column_name", "_text", "_value")
            .agg(F.count(F.lit(1)).alias("_n")).groupBy("column_name", "_text")
            .agg(F.sum("_n").alias("rows"), F.sum(F.when(F.col("_value").isNull(), n).otherwise(0)).alias("missing"),
                 F.count("_value").alias("distinct_values"), F.sum(n * F.length("_value")).alias("_characters"))
            .select(F.lit(name).alias("table_name"), "column_name", "rows", "missing", "distinct_values",
                    F.when(F.col("_text"), F.coalesce("_characters", F.lit(0))).alias("characters")))


def csv_exports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five tables as CSV, load the exports into typed tables and profile these."""
    folder = fresh_work_dir(spark, "csv-exports")
    profiles = []
    for name in EXPORTED:
        export = os.path.join(folder, "exports", name)
        write_csv(read_table(spark, data_dir, name), export)
        loaded = load_export(spark, export, os.path.join(folder, "tables", name), SCHEMAS[name])
        profiles.append(profile_columns(loaded, name))
    return reduce(DataFrame.unionByName, profiles)


def _profile_sql(table: str, field: T.StructField) -> str:
    missing = {T.StringType: f"nullif({field.name}, '')", T.DoubleType: f"CASE WHEN NOT isnan({field.name}) THEN {field.name} END"}
    text = isinstance(field.dataType, T.StringType)
    return f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS rows, count(*) - count(v) AS missing,
  count(DISTINCT v) AS distinct_values, CAST({'coalesce(sum(length(v)), 0)' if text else 'NULL'} AS BIGINT) AS characters
FROM (SELECT {missing.get(type(field.dataType), field.name)} AS v FROM {table})"""


CSV_EXPORTS_LOAD_SQL = "\nUNION ALL".join(_profile_sql(name, field) for name in EXPORTED for field in SCHEMAS[name])
