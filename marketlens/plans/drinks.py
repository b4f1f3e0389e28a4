"""Per-country drink figures: metric leaders and zero-alcohol countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

METRICS = ["beer_servings", "spirit_servings", "wine_servings", "total_litres_of_pure_alcohol"]


def metric_leaders(df: DataFrame, entity: str, metrics: list[str]) -> DataFrame:
    """Entities with a positive value per metric, ranked (ties share a rank)."""
    long = df.select(entity, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metrics])).alias("p")).select("p.metric", entity, "p.value")
    w = Window.partitionBy("metric").orderBy(F.col("value").desc())
    return (long.where(F.col("value") > 0)
            .withColumn("rank", F.rank().over(w).cast("int")))


def drink_metric_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_leaders(read_table(spark, data_dir, "country_drinks"), "country", METRICS)


DRINK_METRIC_LEADERS_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS metric, country, CAST({m} AS DOUBLE) AS value,
  CAST(rank() OVER (ORDER BY {m} DESC) AS INTEGER) AS rank
FROM country_drinks WHERE {m} > 0""" for m in METRICS)


def zero_alcohol_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_drinks").where(
        F.col("total_litres_of_pure_alcohol") == 0.0)


ZERO_ALCOHOL_COUNTRIES_SQL = """
SELECT * FROM country_drinks WHERE total_litres_of_pure_alcohol = 0.0
"""
