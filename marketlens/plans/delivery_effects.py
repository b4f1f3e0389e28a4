"""A closer look at the delivery experiment: either direction of each test, and the effect over time."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import clean_double
from marketlens.functions.distributions import at_most_one, norm_sf
from marketlens.operators import hypothesis as H
from marketlens.operators.relational import attach_one_row, join_by_groups
from marketlens.plans.experiment import (ARM_VALUES_SQL, CONTROL, ON_TIME_SHARE, TEST, arm_rows, paired_differences,
                                         trial_rows)
from marketlens.sources.tables import read_table


def both_directions(run: Callable[[str], DataFrame], statistic: str, name: str) -> DataFrame:
    """One test per city with the p-value of a larger and of a smaller statistic."""
    greater = run("greater").select("city", F.col(statistic).alias("statistic"), F.col("p_value").alias("p_greater"))
    less = run("less").select("city", F.col("p_value").alias("p_less"))
    return join_by_groups(greater, less, ["city"]).select(
        "city", F.lit(name).alias("test"), F.when(F.col("p_greater").isNotNull(), F.col("statistic")).alias("statistic"),
        "p_greater", "p_less", at_most_one(2 * F.least("p_greater", "p_less")).alias("p_two_sided"))


def alternatives_per_city(trial: DataFrame) -> DataFrame:
    """Statistic and p-values in both directions of five tests per city, from one row per order."""
    rows, pairs = arm_rows(trial), paired_differences(trial)
    on_time = pairs.select("city", (F.col("d") <= 0).alias("on_time"))
    arms = ("x", "experiment_group", CONTROL, TEST, ["city"])
    return reduce(DataFrame.unionByName, [
        both_directions(lambda a: H.welch(rows, *arms, a), "t", "welch"),
        both_directions(lambda a: H.mann_whitney(rows, *arms, alternative=a), "u", "mann_whitney"),
        both_directions(lambda a: H.one_sample_t(pairs, "d", 0.0, ["city"], a), "t", "paired_t"),
        both_directions(lambda a: H.wilcoxon_signed_rank(pairs, "d", ["city"], alternative=a), "w_plus", "wilcoxon"),
        both_directions(lambda a: H.proportion_z(on_time, "on_time", ON_TIME_SHARE, ["city"], a), "z", "on_time")])


def delivery_test_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether deliveries are faster or slower, by every test and city."""
    return alternatives_per_city(trial_rows(spark, data_dir))


def effect_by_week(rows: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Means of both arms per week of ``assigned_at``, and a test of whether their difference changes.

    The test compares the slopes of ``x`` over time in the two arms; its
    columns are equal in all rows, and NULL where a slope or its error is undefined.
    """
    day = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("assigned_at")) / 86_400e6
    weekly, lines = [], []
    for arm in (CONTROL, TEST):
        x = F.when(F.col("experiment_group") == arm, F.col("x"))
        weekly += [F.count(x).alias(f"n_{arm}"), F.avg(x).alias(f"mean_{arm}")]
        lines += [F.regr_count(x, day).alias(f"_n_{arm}"), F.regr_sxx(x, day).alias(f"_sxx_{arm}"),
                  F.regr_sxy(x, day).alias(f"_sxy_{arm}"), F.regr_syy(x, day).alias(f"_syy_{arm}")]
    line = rows.agg(*lines)
    usable, errors = F.lit(True), F.lit(0.0)
    for arm in (CONTROL, TEST):
        n, sxx, sxy, syy = (F.col(f"_{c}_{arm}") for c in ("n", "sxx", "sxy", "syy"))
        usable &= (n >= 3) & (sxx > 0)
        left = syy - F.try_divide(sxy * sxy, sxx)
        # What rounding leaves of an exact line is no error.
        errors += F.when(left > 1e-13 * syy, F.try_divide(left, (n - 2) * sxx)).otherwise(0.0)
        line = line.withColumn(f"slope_{arm}", F.try_divide(sxy, sxx))
    line = line.withColumn("_error", F.when(usable & (errors > 0), F.sqrt(errors)))
    z = (F.col("slope_test") - F.col("slope_control")) / F.col("_error")
    line = line.select(*[F.when(F.col("_error").isNotNull(), F.col(f"slope_{a}")).alias(f"slope_{a}") for a in (CONTROL, TEST)],
                       z.alias("z")).withColumn("p_value", at_most_one(2 * norm_sf(F.abs("z"))))
    weeks = rows.groupBy(F.date_trunc("week", "assigned_at").cast("date").alias("week_start")).agg(*weekly)
    return attach_one_row(weeks, line).select(
        "week_start", "n_control", "n_test", "mean_control", "mean_test",
        (F.col("mean_test") - F.col("mean_control")).alias("difference"), "slope_control", "slope_test", "z", "p_value",
        H.decide(F.col("p_value"), alpha).alias("reject"))


def delivery_effect_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment week by week, by the time at which orders were assigned."""
    assigned = (read_table(spark, data_dir, "delivery_assignments").where("assigned_at IS NOT NULL")
                .dropDuplicates(["order_id"]))
    return effect_by_week(arm_rows(trial_rows(spark, data_dir)).join(assigned, "order_id"))


# Every column but the p-value and the decision.
DELIVERY_EFFECT_BY_WEEK_STATISTICS_SQL = f"""
WITH r AS (SELECT a.experiment_group = 'test' AS test, a.x AS y, assigned_at,
             epoch_us(assigned_at) / 86400e6 - 19000 AS d
           FROM ({ARM_VALUES_SQL.replace('SELECT city', 'SELECT order_id, city')}) a
           JOIN (SELECT DISTINCT * FROM delivery_assignments) USING (order_id) WHERE assigned_at IS NOT NULL),
s AS (SELECT regr_slope(y, d) FILTER (WHERE NOT test) AS sc, regr_slope(y, d) FILTER (WHERE test) AS st,
        {' + '.join(f"(regr_syy(y, d) FILTER (WHERE {w}) - regr_sxy(y, d) FILTER (WHERE {w}) ** 2 / regr_sxx(y, d) FILTER (WHERE {w}))"
                    f" / ((count(*) FILTER (WHERE {w}) - 2) * regr_sxx(y, d) FILTER (WHERE {w}))" for w in ("test", "NOT test"))} AS v
      FROM r)
SELECT CAST(date_trunc('week', assigned_at) AS DATE) AS week_start, count(*) FILTER (WHERE NOT test) AS n_control,
  count(*) FILTER (WHERE test) AS n_test, avg(y) FILTER (WHERE NOT test) AS mean_control,
  avg(y) FILTER (WHERE test) AS mean_test,
  avg(y) FILTER (WHERE test) - avg(y) FILTER (WHERE NOT test) AS difference,
  any_value(sc) AS slope_control, any_value(st) AS slope_test, any_value((st - sc) / sqrt(v)) AS z
FROM r, s GROUP BY 1
"""
