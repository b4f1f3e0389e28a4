"""Profiling of columns: summaries, frequency tables and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import clean_double
from marketlens.operators.ranks import exact_quantiles
from marketlens.operators.relational import join_by_groups

QUARTILES = ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))


def describe_numeric(df: DataFrame, value: str, by: Sequence[str],
                     approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max per group.

    NaN counts as missing.  Exact quartiles interpolate between order
    statistics (see :func:`exact_quantiles`); ``approximate`` uses Spark's
    bounded-memory quantile sketch instead.
    """
    by = list(by)
    x = clean_double(value)
    data = df.select(*by, x.alias("_x"))
    moments = data.groupBy(*by).agg(
        F.count("_x").alias("count"), F.avg("_x").alias("mean"),
        F.stddev_samp("_x").alias("std"), F.min("_x").alias("min"), F.max("_x").alias("max"))
    probs = [p for p, _ in QUARTILES]
    names = [n for _, n in QUARTILES]
    if approximate:
        qs = data.groupBy(*by).agg(F.percentile_approx("_x", probs, accuracy).alias("_q"))
        qs = qs.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    else:
        qs = exact_quantiles(data, by, "_x", probs, names)
    out = join_by_groups(moments, qs, by, "left")
    return out.select(*by, "count", "mean", "std", "min", *names, "max")


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "count",
                 dropna: bool = True) -> DataFrame:
    """Rows per combination of ``cols``; NULL combinations dropped by default."""
    data = df
    if dropna:
        for c in cols:
            data = data.where(F.col(c).isNotNull())
    return data.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def histogram(df: DataFrame, value: str, width: float, origin: float = 0.0,
              by: Sequence[str] = ()) -> DataFrame:
    """Half-open bins [start, start + width) shared by all groups.

    A value on an edge goes to the upper bin; bins without values are absent.
    """
    by = list(by)
    x = clean_double(value)
    b = F.floor((x - F.lit(origin)) / F.lit(width))
    binned = df.select(*by, b.alias("_b")).where(F.col("_b").isNotNull())
    start = F.lit(origin) + F.col("_b") * F.lit(width)
    return (binned.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("count"))
            .select(*by, start.cast("double").alias("bin_start"),
                    (start + F.lit(width)).cast("double").alias("bin_end"), "count"))


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """filled, distinct values, most frequent value (ties to the smallest) per column.

    The columns are unpivoted into (column, value) pairs so one aggregation
    over (column, value) serves every column; NULL values are kept as a pair
    of their own, so a column without values still gets its row.  One row per
    column then picks its top value with a mergeable ``min_by``.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        for c in cols])).alias("p")).select("p.column_name", "p.v")
    per_value = pairs.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    filled_n = F.when(F.col("v").isNotNull(), F.col("n"))
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(filled_n), F.lit(0)).cast("bigint").alias("filled"),
        F.count("v").cast("bigint").alias("distinct_values"),
        F.min_by("v", F.struct(F.col("v").isNull(), -F.col("n"), F.col("v"))).alias("top"),
        F.coalesce(F.max(filled_n), F.lit(0)).cast("bigint").alias("top_count"))
