"""The delivery-time A/B experiment: summaries, tests and the one-row report.

Rows are deduplicated by order id first (copies are exact repeats).  The
arms are the groups written exactly ``control`` and ``test``; misspelt or
missing groups are left out of the arm statistics.  NaN delivery times count
as missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import clean_double, is_missing
from marketlens.functions.distributions import t_two_sided
from marketlens.operators import hypothesis as H
from marketlens.operators.profiling import describe_numeric, histogram
from marketlens.operators.resampling import bootstrap_relative_change, permutation_mean_diff
from marketlens.sources.tables import read_table

CONTROL, TEST = "control", "test"
ALPHA = 0.05
PROMISED_MINUTES = 45.0
ON_TIME_SHARE = 0.48
HISTOGRAM_WIDTH = 5.0


def trial_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trial with one row per order id."""
    return read_table(spark, data_dir, "delivery_trial").dropDuplicates(["order_id"])


def arm_rows(trial: DataFrame) -> DataFrame:
    """Rows of the two arms with a usable delivery time (as ``x``)."""
    return (trial.where(F.col("experiment_group").isin(CONTROL, TEST))
            .withColumn("x", clean_double("delivery_time")).where(F.col("x").isNotNull()))


def _change_cols() -> dict:
    mc, mt = F.col("mean_control"), F.col("mean_test")
    return {
        "change_vs_test_pct": F.when(mt != 0, 100 * (mt - mc) / mt),
        "change_vs_control_pct": F.when(mc != 0, 100 * (mt - mc) / mc),
    }


def experiment_report(trial: DataFrame, by: list[str], alpha: float = ALPHA) -> DataFrame:
    """Sizes, means, deviations, normality, Welch test, change and decision.

    One conditional aggregate per group computes every moment of both arms;
    the tests are expressions on that row.
    """
    arms = trial.where(F.col("experiment_group").isin(CONTROL, TEST))
    x = clean_double("delivery_time")
    g = F.col("experiment_group")
    cols = [F.count_if(is_missing("delivery_time")).alias("missing")]
    for p, label in (("control", CONTROL), ("test", TEST)):
        v = F.when(g == label, x)
        cols += [F.count(v).alias(f"n_{p}"), F.avg(v).alias(f"mean_{p}"),
                 H.spread(F.var_samp(v), v).alias(f"var_{p}"), F.stddev_samp(v).alias(f"std_{p}"),
                 H.spread(F.var_pop(v), v).alias(f"m2_{p}"), F.skewness(v).alias(f"skew_{p}"),
                 (F.kurtosis(v) + 3).alias(f"kurt_{p}")]
    m = arms.groupBy(*by).agg(*cols)
    for p in ("control", "test"):
        dag = H.dagostino_columns(F.col(f"n_{p}"), F.col(f"skew_{p}"), F.col(f"kurt_{p}"),
                                  F.col(f"m2_{p}"))
        m = m.withColumn(f"normal_p_{p}", dag["p_value"])
    welch = H.welch_columns("control", "test")
    m = m.withColumn("t", welch["t"]).withColumn("df", welch["df"])
    m = m.withColumn("p_value", t_two_sided(F.col("t"), F.col("df")))
    for name, c in _change_cols().items():
        m = m.withColumn(name, c)
    return m.select(*by, "missing", "n_control", "n_test", "mean_control", "mean_test",
                    "std_control", "std_test", "normal_p_control", "normal_p_test",
                    "t", "df", "p_value", "change_vs_test_pct", "change_vs_control_pct",
                    H.decide(F.col("p_value"), alpha).alias("reject"))


def ab_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_report(trial_rows(spark, data_dir), [])


def ab_delivery_report_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_report(trial_rows(spark, data_dir), ["city"])


def delivery_time_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    trial = trial_rows(spark, data_dir).where(F.col("experiment_group").isNotNull())
    return describe_numeric(trial, "delivery_time", ["experiment_group"])


def delivery_time_by_city_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-time summary per city and arm, to spot cities that drive the result."""
    rows = arm_rows(trial_rows(spark, data_dir)).where(F.col("x").isNotNull())
    return describe_numeric(rows, "x", ["city", "experiment_group"])


def delivery_time_quantiles_approx(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Quartiles per city and arm from Spark's bounded-memory quantile sketch.

    With ``accuracy`` 10,000 each returned value is an actual value whose
    rank is within n / 10,000 of the target, well inside 1% of n.
    """
    rows = arm_rows(trial_rows(spark, data_dir))
    q = rows.groupBy("city", "experiment_group").agg(
        F.count("x").alias("n"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("city", "experiment_group", "n",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def delivery_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trial_rows(spark, data_dir).where(is_missing("delivery_time"))


def delivery_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = arm_rows(trial_rows(spark, data_dir))
    return histogram(rows, "x", HISTOGRAM_WIDTH, 0.0, ["experiment_group"])


def ab_arm_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    g = F.col("experiment_group")
    return (trial_rows(spark, data_dir)
            .agg(F.count_if(g == CONTROL).alias("n_control"), F.count_if(g == TEST).alias("n_test"))
            .withColumn("difference", F.col("n_control") - F.col("n_test")))


def ab_relative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = arm_rows(trial_rows(spark, data_dir))
    g = F.col("experiment_group")
    m = rows.agg(F.avg(F.when(g == CONTROL, F.col("x"))).alias("mean_control"),
                 F.avg(F.when(g == TEST, F.col("x"))).alias("mean_test"))
    for name, c in _change_cols().items():
        m = m.withColumn(name, c)
    return m


def delivery_normality_dagostino(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = arm_rows(trial_rows(spark, data_dir))
    return H.dagostino_pearson(rows, "x", ["city", "experiment_group"])


def delivery_normality_shapiro(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = arm_rows(trial_rows(spark, data_dir))
    return H.shapiro_wilk(rows, "x", ["city", "experiment_group"])


def delivery_welch_greater(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = arm_rows(trial_rows(spark, data_dir))
    w = H.welch(rows, "x", "experiment_group", CONTROL, TEST, ["city"], "greater")
    return w.select("city", F.col("n_a").alias("n_control"), F.col("n_b").alias("n_test"),
                    "t", "df", "p_value", H.decide(F.col("p_value")).alias("reject"))


def delivery_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = arm_rows(trial_rows(spark, data_dir))
    mw = H.mann_whitney(rows, "x", "experiment_group", CONTROL, TEST, ["city"])
    return mw.select("city", F.col("n_a").alias("n_control"), F.col("n_b").alias("n_test"),
                     "u", "z", "p_value", "method", H.decide(F.col("p_value")).alias("reject"))


def paired_differences(trial: DataFrame) -> DataFrame:
    """Actual minus promised time for orders with both times present."""
    a, b = clean_double("delivery_time"), clean_double("predicted_time")
    return trial.select("city", (a - b).alias("d")).where(F.col("d").isNotNull())


def delivery_paired_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = H.one_sample_t(paired_differences(trial_rows(spark, data_dir)), "d", 0.0, ["city"])
    return t.select("city", "n", F.col("mean").alias("mean_diff"), "t", "df", "p_value",
                    H.decide(F.col("p_value")).alias("reject"))


def delivery_wilcoxon_signed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    w = H.wilcoxon_signed_rank(paired_differences(trial_rows(spark, data_dir)), "d", ["city"])
    return w.withColumn("reject", H.decide(F.col("p_value")))


def delivery_ttest_one_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = arm_rows(trial_rows(spark, data_dir))
    t = H.one_sample_t(rows, "x", PROMISED_MINUTES, ["city", "experiment_group"])
    return t.select("city", "experiment_group", "n", "mean", "t", "df", "p_value",
                    H.decide(F.col("p_value")).alias("reject"))


def delivery_ttest_from_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = arm_rows(trial_rows(spark, data_dir))
    summary = rows.groupBy("city", "experiment_group").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"),
        H.spread(F.stddev_pop("x"), F.col("x")).alias("sigma"))
    return H.t_from_moments(summary, PROMISED_MINUTES).select(
        "city", "experiment_group", "n", "mean", "sigma", "t", "df", "p_value")


def on_time_proportion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    trial = trial_rows(spark, data_dir).where(F.col("experiment_group").isin(CONTROL, TEST))
    a, b = clean_double("delivery_time"), clean_double("predicted_time")
    rows = (trial.select("experiment_group", (a <= b).alias("on_time"))
            .where(F.col("on_time").isNotNull()))
    z = H.proportion_z(rows, "on_time", ON_TIME_SHARE, ["experiment_group"])
    return z.select("experiment_group", "n", "successes", "share", "z", "p_value",
                    H.decide(F.col("p_value")).alias("reject"))


def t_test_p_values(trial: DataFrame) -> DataFrame:
    """city, test and p_value of both Welch tests and the paired test, from one aggregate.

    A test has a row for each city with rows it can use: any of the two arms
    (``welch_two_sided``), a delivery time in one (``welch_greater``), or an
    order with both times (``paired_t``).
    """
    x, d = clean_double("delivery_time"), clean_double("delivery_time") - clean_double("predicted_time")
    in_arm = F.col("experiment_group").isin(CONTROL, TEST)
    cols = [F.count_if(in_arm).alias("n_arms")]
    for name, v in (("control", F.when(F.col("experiment_group") == CONTROL, x)),
                    ("test", F.when(F.col("experiment_group") == TEST, x)), ("paired", d)):
        cols += [F.count(v).alias(f"n_{name}"), F.avg(v).alias(f"mean_{name}"),
                 H.spread(F.var_samp(v), v).alias(f"var_{name}")]
    m = trial.groupBy("city").agg(*cols)
    for name, c in H.welch_columns("control", "test").items():
        m = m.withColumn(name, c)
    n, var = F.col("n_paired"), F.col("var_paired")
    paired_t = F.when((n >= 2) & (var > 0), F.try_divide(F.col("mean_paired"), F.sqrt(var / n)))
    tests = [
        ("welch_two_sided", F.col("n_arms"), H.p_for(F.col("t"), F.col("df"), "two-sided")),
        ("welch_greater", F.col("n_control") + F.col("n_test"), H.p_for(F.col("t"), F.col("df"), "greater")),
        ("paired_t", n, H.p_for(paired_t, n - 1, "two-sided")),
    ]
    for name, _, p in tests:
        m = m.withColumn(name, p)
    return m.select("city", F.inline(F.array(*[
        F.struct(F.lit(name).alias("test"), F.col(name).alias("p_value"), usable.alias("_usable"))
        for name, usable, _ in tests]))).where(F.col("_usable") > 0).drop("_usable")


def delivery_test_decisions(spark: SparkSession, data_dir: str,
                            alpha: float = ALPHA) -> DataFrame:
    """p-value and decision of every per-city test of the experiment."""
    parts = [
        t_test_p_values(trial_rows(spark, data_dir)),
        delivery_mann_whitney(spark, data_dir).select(
            "city", F.lit("mann_whitney_greater").alias("test"), "p_value"),
        delivery_wilcoxon_signed_rank(spark, data_dir).select(
            "city", F.lit("wilcoxon").alias("test"), "p_value"),
    ]
    return (reduce(DataFrame.unionByName, parts)
            .withColumn("reject", H.decide(F.col("p_value"), alpha)))


def ab_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = arm_rows(trial_rows(spark, data_dir))
    return bootstrap_relative_change(rows, "x", "experiment_group", CONTROL, TEST, "order_id")


def ab_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = arm_rows(trial_rows(spark, data_dir))
    return permutation_mean_diff(rows, "x", "experiment_group", CONTROL, TEST, "order_id")


# Reference SQL (DuckDB) for the parts of the experiment fixed by formulas
# without tail probabilities.  Statistics-only forms end in _STATISTICS_SQL
# and cover every column of the query except the p-value and decision.
_TRIAL_SQL = "(SELECT DISTINCT ON (order_id) * FROM delivery_trial)"
_X = "CASE WHEN isnan(delivery_time) THEN NULL ELSE delivery_time END"
_ARMS_SQL = (f"(SELECT *, {_X} AS x FROM {_TRIAL_SQL} t "
             "WHERE experiment_group IN ('control', 'test'))")

ARM_VALUES_SQL = f"SELECT city, experiment_group, x FROM {_ARMS_SQL} a WHERE x IS NOT NULL"

DELIVERY_TIME_DESCRIBE_SQL = f"""
SELECT experiment_group, count({_X}) AS count, avg({_X}) AS mean, stddev_samp({_X}) AS std,
  min({_X}) AS min, quantile_cont({_X}, 0.25) AS q25, quantile_cont({_X}, 0.5) AS q50,
  quantile_cont({_X}, 0.75) AS q75, max({_X}) AS max
FROM {_TRIAL_SQL} t WHERE experiment_group IS NOT NULL GROUP BY experiment_group
"""

DELIVERY_TIME_BY_CITY_DESCRIBE_SQL = f"""
SELECT city, experiment_group, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM {_ARMS_SQL} a WHERE x IS NOT NULL GROUP BY city, experiment_group
"""

DELIVERY_MISSING_ROWS_SQL = f"""
SELECT * FROM {_TRIAL_SQL} t WHERE delivery_time IS NULL OR isnan(delivery_time)
"""

DELIVERY_TIME_HISTOGRAM_SQL = f"""
SELECT experiment_group, floor(x / 5) * 5 AS bin_start, floor(x / 5) * 5 + 5 AS bin_end,
       count(*) AS count
FROM {_ARMS_SQL} a WHERE x IS NOT NULL GROUP BY ALL
"""

AB_ARM_BALANCE_SQL = f"""
SELECT count(*) FILTER (WHERE experiment_group = 'control') AS n_control,
       count(*) FILTER (WHERE experiment_group = 'test') AS n_test,
       count(*) FILTER (WHERE experiment_group = 'control')
         - count(*) FILTER (WHERE experiment_group = 'test') AS difference
FROM {_TRIAL_SQL} t
"""

AB_RELATIVE_CHANGE_SQL = f"""
WITH m AS (SELECT avg(x) FILTER (WHERE experiment_group = 'control') AS mean_control,
                  avg(x) FILTER (WHERE experiment_group = 'test') AS mean_test
           FROM {_ARMS_SQL} a)
SELECT mean_control, mean_test,
  CASE WHEN mean_test <> 0 THEN 100 * (mean_test - mean_control) / mean_test END
    AS change_vs_test_pct,
  CASE WHEN mean_control <> 0 THEN 100 * (mean_test - mean_control) / mean_control END
    AS change_vs_control_pct
FROM m
"""

DELIVERY_TTEST_ONE_SAMPLE_STATISTICS_SQL = f"""
SELECT city, experiment_group, count(x) AS n, avg(x) AS mean,
  CASE WHEN count(x) >= 2 AND stddev_samp(x) > 0
       THEN (avg(x) - 45) / (stddev_samp(x) / sqrt(count(x))) END AS t,
  count(x) - 1 AS df
FROM {_ARMS_SQL} a WHERE x IS NOT NULL GROUP BY city, experiment_group
"""

DELIVERY_TTEST_FROM_MOMENTS_STATISTICS_SQL = f"""
SELECT city, experiment_group, count(x) AS n, avg(x) AS mean, stddev_pop(x) AS sigma,
  CASE WHEN count(x) >= 2 AND stddev_pop(x) > 0
       THEN (avg(x) - 45) * sqrt(count(x) - 1) / stddev_pop(x) END AS t,
  count(x) - 1 AS df
FROM {_ARMS_SQL} a WHERE x IS NOT NULL GROUP BY city, experiment_group
"""

DELIVERY_PAIRED_TTEST_STATISTICS_SQL = f"""
WITH d AS (SELECT city, delivery_time - predicted_time AS d FROM {_TRIAL_SQL} t
           WHERE NOT isnan(delivery_time) AND NOT isnan(predicted_time))
SELECT city, count(d) AS n, avg(d) AS mean_diff,
  CASE WHEN count(d) >= 2 AND stddev_samp(d) > 0
       THEN avg(d) / (stddev_samp(d) / sqrt(count(d))) END AS t,
  count(d) - 1 AS df
FROM d WHERE d IS NOT NULL GROUP BY city
"""

_WELCH_MOMENTS_SQL = f"""
WITH m AS (
  SELECT city,
    count(x) FILTER (WHERE experiment_group = 'control') AS nc,
    count(x) FILTER (WHERE experiment_group = 'test') AS nt,
    avg(x) FILTER (WHERE experiment_group = 'control') AS mc,
    avg(x) FILTER (WHERE experiment_group = 'test') AS mt,
    var_samp(x) FILTER (WHERE experiment_group = 'control') / count(x) FILTER (
      WHERE experiment_group = 'control') AS ec,
    var_samp(x) FILTER (WHERE experiment_group = 'test') / count(x) FILTER (
      WHERE experiment_group = 'test') AS et
  FROM {_ARMS_SQL} a GROUP BY city),
w AS (SELECT *, nc >= 2 AND nt >= 2 AND ec + et > 0 AS ok FROM m)
"""

DELIVERY_WELCH_GREATER_STATISTICS_SQL = _WELCH_MOMENTS_SQL + """
SELECT city, nc AS n_control, nt AS n_test,
  CASE WHEN ok THEN (mc - mt) / sqrt(ec + et) END AS t,
  CASE WHEN ok THEN (ec + et) * (ec + et) / (ec * ec / (nc - 1) + et * et / (nt - 1)) END AS df
FROM w
"""

ON_TIME_PROPORTION_STATISTICS_SQL = f"""
WITH r AS (SELECT experiment_group, delivery_time <= predicted_time AS ok FROM {_TRIAL_SQL} t
           WHERE experiment_group IN ('control', 'test') AND NOT isnan(delivery_time)
             AND NOT isnan(predicted_time)),
s AS (SELECT experiment_group, count(*) AS n, count(*) FILTER (WHERE ok) AS successes
      FROM r WHERE ok IS NOT NULL GROUP BY experiment_group)
SELECT experiment_group, n, successes, successes / n AS share,
  CASE WHEN successes > 0 AND successes < n
       THEN (successes / n - 0.48) / sqrt((successes / n) * (1 - successes / n) / n) END AS z
FROM s
"""
