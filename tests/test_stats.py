import math
import os

import pytest
from pyspark.sql import functions as F

from marketlens.functions import distributions as D
from marketlens.operators import hypothesis as H
from marketlens.plans import experiment
from tests.oracle import assert_matches_sql, rows_of_spark, rows_of_sql

# Small textbook samples with worked results (voltage readings, two measuring
# methods on the same items, blood pressure of city and village residents).
VOLTAGE = [12.9, 11.6, 13.5, 13.9, 12.1, 11.9, 13.0]
METHODS = [(23.1, 22.7), (23.2, 23.6), (26.5, 27.1), (26.6, 27.4), (27.1, 27.4),
           (48.3, 46.8), (40.5, 40.4), (25.0, 24.9), (38.4, 38.1), (23.5, 23.8)]
CITY = [132, 111, 119, 138, 200, 131, 138, 170, 159, 140]
VILLAGE = [115, 190, 127, 155, 148, 121, 116, 121, 197]


def _single(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "x double")


def _arms(spark):
    rows = [("city", float(v)) for v in CITY] + [("village", float(v)) for v in VILLAGE]
    return spark.createDataFrame(rows, "arm string, x double")


def test_one_sample_and_moment_forms(spark):
    t = H.one_sample_t(_single(spark, VOLTAGE), "x", 12.0, []).collect()[0]
    assert t.t == pytest.approx(2.157802, abs=1e-6)
    assert t.df == 6 and t.p_value == pytest.approx(0.074302, abs=1e-6)
    s = _single(spark, VOLTAGE).agg(F.count("x").alias("n"), F.avg("x").alias("mean"),
                                    F.stddev_pop("x").alias("sigma"))
    m = H.t_from_moments(s, 12.0).collect()[0]
    assert m.t == pytest.approx(t.t, rel=1e-12) and m.p_value == pytest.approx(t.p_value)
    below = H.t_from_moments(s, 14.0).collect()[0]
    assert below.t < 0 and below.p_value <= 1.0


def test_paired_t_and_wilcoxon(spark):
    pairs = spark.createDataFrame([(a - b,) for a, b in METHODS], "d double")
    t = H.one_sample_t(pairs, "d", 0.0, []).collect()[0]
    assert abs(t.t) < 1e-9 and t.p_value == pytest.approx(1.0)
    w = H.wilcoxon_signed_rank(pairs, "d", []).collect()[0]
    assert (w.w_plus, w.w_minus) == (23.0, 32.0)
    assert w.w_plus + w.w_minus == 10 * 11 / 2
    assert w.p_value == pytest.approx(0.685547, abs=1e-6) and w.method == "exact"
    rounded = spark.createDataFrame([(round(a - b, 6),) for a, b in METHODS], "d double")
    r = H.wilcoxon_signed_rank(rounded, "d", []).collect()[0]
    assert (r.w_plus, r.w_minus) == (23.5, 31.5)
    assert r.p_value == pytest.approx(0.712891, abs=1e-6)
    asym = H.wilcoxon_signed_rank(pairs, "d", [], exact_max_n=0).collect()[0]
    assert asym.p_value == pytest.approx(0.645819, abs=1e-6)
    asym_r = H.wilcoxon_signed_rank(rounded, "d", [], exact_max_n=0).collect()[0]
    assert asym_r.p_value == pytest.approx(0.682308, abs=1e-6)


def test_welch_and_swap(spark):
    w = H.welch(_arms(spark), "x", "arm", "city", "village", [], "greater").collect()[0]
    assert w.t == pytest.approx(0.034795, abs=1e-6)
    assert w.df == pytest.approx(15.601703, abs=1e-6)
    assert w.p_value == pytest.approx(0.486342, abs=1e-6)
    s = H.welch(_arms(spark), "x", "arm", "village", "city", [], "greater").collect()[0]
    assert s.t == pytest.approx(-w.t)


def test_mann_whitney(spark):
    mw = H.mann_whitney(_arms(spark), "x", "arm", "city", "village", []).collect()[0]
    assert mw.u == 50.0 and mw.z == pytest.approx(0.367746, abs=1e-6)
    assert mw.p_value == pytest.approx(0.356531, abs=1e-6) and mw.method == "asymptotic"
    other = H.mann_whitney(_arms(spark), "x", "arm", "village", "city", []).collect()[0]
    assert mw.u + other.u == 10 * 9


def test_mann_whitney_exact_against_enumeration(spark):
    import itertools
    a, b = [1.5, 7.0, 3.0], [2.0, 4.0, 5.0, 6.0, 8.5]
    rows = [("a", v) for v in a] + [("b", v) for v in b]
    mw = H.mann_whitney(spark.createDataFrame(rows, "arm string, x double"),
                        "x", "arm", "a", "b", []).collect()[0]
    pooled = sorted(a + b)
    u_obs = sum(1 for x in a for y in b if x > y)
    hits = total = 0
    for pick in itertools.combinations(pooled, len(a)):
        rest = [v for v in pooled if v not in pick]
        total += 1
        hits += sum(1 for x in pick for y in rest if x > y) >= u_obs
    assert mw.method == "exact" and mw.u == u_obs
    assert mw.p_value == pytest.approx(hits / total)


@pytest.mark.parametrize("values,w,p", [
    (VOLTAGE, 0.9462, 0.6946), ([a for a, _ in METHODS], 0.7864, 0.0099),
    ([b for _, b in METHODS], 0.8127, 0.0207), ([a - b for a, b in METHODS], 0.8998, 0.2183),
    (CITY, 0.9101, 0.2814), (VILLAGE, 0.8287, 0.0431)])
def test_shapiro_wilk_goldens(spark, values, w, p):
    r = H.shapiro_wilk(_single(spark, values), "x", []).collect()[0]
    assert r.w == pytest.approx(w, abs=1e-4) and r.p_value == pytest.approx(p, abs=1e-4)
    assert r.large_sample is False


def test_shapiro_edges(spark):
    r = H.shapiro_wilk(_single(spark, [1.0, 2.0, 4.0]), "x", []).collect()[0]
    assert 0 < r.w <= 1 and 0 <= r.p_value <= 1
    assert H.shapiro_wilk(_single(spark, [3.0] * 5), "x", []).collect()[0].w is None
    assert H.shapiro_wilk(_single(spark, [1.0, 2.0]), "x", []).collect()[0].w is None


def test_proportion_z(spark):
    rows = spark.createDataFrame([(i < 2500,) for i in range(5000)], "s boolean")
    z = H.proportion_z(rows, "s", 0.48, []).collect()[0]
    assert z.z == pytest.approx(2.828427, abs=1e-6)
    assert z.p_value == pytest.approx(0.004678, abs=1e-6)


def test_dagostino_matches_raw_moments(spark):
    import random
    rnd = random.Random(3)
    values = [rnd.gauss(0, 1) ** 3 for _ in range(60)]
    r = H.dagostino_pearson(_single(spark, values), "x", []).collect()[0]
    n = len(values)
    mean = sum(values) / n
    m2 = sum((v - mean) ** 2 for v in values) / n
    m3 = sum((v - mean) ** 3 for v in values) / n
    m4 = sum((v - mean) ** 4 for v in values) / n
    assert r.skewness == pytest.approx(m3 / m2 ** 1.5)
    assert r.kurtosis == pytest.approx(m4 / m2 ** 2)
    assert r.p_value == pytest.approx(math.exp(-r.k2 / 2))
    assert r.p_value < 0.01
    small = H.dagostino_pearson(_single(spark, values[:7]), "x", []).collect()[0]
    assert small.k2 is None


def test_tail_functions():
    assert D.t_sf_value(0.0, 3.5) == pytest.approx(0.5)
    assert D.t_sf_value(1.96, 1e6) == pytest.approx(D.norm_sf_value(1.96), rel=1e-4)
    assert D.mann_whitney_exact_sf_value(2, 2, 0) == pytest.approx(1.0)


SQL_CASES = ["delivery_time_describe", "delivery_missing_rows", "delivery_time_histogram",
             "ab_arm_balance", "ab_relative_change"]
STAT_CASES = [
    ("delivery_ttest_one_sample", "DELIVERY_TTEST_ONE_SAMPLE_STATISTICS_SQL",
     ["city", "experiment_group", "n", "mean", "t", "df"]),
    ("delivery_ttest_from_moments", "DELIVERY_TTEST_FROM_MOMENTS_STATISTICS_SQL",
     ["city", "experiment_group", "n", "mean", "sigma", "t", "df"]),
    ("delivery_paired_ttest", "DELIVERY_PAIRED_TTEST_STATISTICS_SQL",
     ["city", "n", "mean_diff", "t", "df"]),
    ("delivery_welch_greater", "DELIVERY_WELCH_GREATER_STATISTICS_SQL",
     ["city", "n_control", "n_test", "t", "df"]),
    ("on_time_proportion_ztest", "ON_TIME_PROPORTION_STATISTICS_SQL",
     ["experiment_group", "n", "successes", "share", "z"]),
]


@pytest.mark.parametrize("name", SQL_CASES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_experiment_matches_sql(spark, name, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(getattr(experiment, name)(spark, data), data,
                       getattr(experiment, name.upper() + "_SQL"), rel=1e-5)


@pytest.mark.parametrize("name,sql,cols", STAT_CASES, ids=[c[0] for c in STAT_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_experiment_statistics_match_sql(spark, name, sql, cols, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    df = getattr(experiment, name)(spark, data)
    assert_matches_sql(df.select(*cols), data, getattr(experiment, sql), rel=1e-6)
    for r in df.collect():
        if r.p_value is not None:
            assert 0 <= r.p_value <= 1
            if "reject" in r.asDict():
                assert r.reject == (r.p_value < 0.05)


def test_report_agrees_with_parts(spark, sf001):
    rep = experiment.ab_delivery_report(spark, sf001).collect()[0]
    rel = experiment.ab_relative_change(spark, sf001).collect()[0]
    bal = experiment.ab_arm_balance(spark, sf001).collect()[0]
    assert rep.mean_control == pytest.approx(rel.mean_control)
    assert rep.change_vs_test_pct == pytest.approx(rel.change_vs_test_pct)
    assert rep.n_control + rep.n_test + rep.missing <= bal.n_control + bal.n_test
    dag = {r.experiment_group: r for r in
           H.dagostino_pearson(experiment.arm_rows(experiment.trial_rows(spark, sf001)),
                               "x", ["experiment_group"]).collect()}
    assert rep.normal_p_control == pytest.approx(dag["control"].p_value)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quantiles_approx_within_rank_error(spark, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = rows_of_spark(experiment.delivery_time_quantiles_approx(spark, data))
    values = {}
    for city, grp, x in rows_of_sql(data, experiment.ARM_VALUES_SQL):
        values.setdefault((city, grp), []).append(x)
    assert {(r[0], r[1]) for r in got} == set(values)
    for city, grp, n, *qs in got:
        xs = sorted(values[(city, grp)])
        assert n == len(xs)
        for p, q in zip((0.25, 0.5, 0.75), qs):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(xs) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_grouped_run_equals_single_runs(spark, sf001):
    by_city = {r.city: r for r in experiment.ab_delivery_report_by_city(spark, sf001).collect()}
    trial = experiment.trial_rows(spark, sf001)
    some = sorted(by_city)[:2]
    for city in some:
        alone = experiment.experiment_report(trial.where(F.col("city") == city), []).collect()[0]
        for f in ("n_control", "n_test", "t", "df", "p_value", "normal_p_control"):
            a, b = getattr(alone, f), getattr(by_city[city], f)
            assert (a is None and b is None) or a == pytest.approx(b)


def test_rank_tests_on_trial(spark, sf001):
    mw = experiment.delivery_mann_whitney(spark, sf001).collect()
    assert mw and all(0 <= r.p_value <= 1 for r in mw if r.p_value is not None)
    wx = experiment.delivery_wilcoxon_signed_rank(spark, sf001).collect()
    for r in wx:
        assert r.w_plus + r.w_minus == pytest.approx(r.n * (r.n + 1) / 2)
    sw = experiment.delivery_normality_shapiro(spark, sf001).collect()
    assert sw and all(r.w is None or 0 < r.w <= 1 for r in sw)
    dec = experiment.delivery_test_decisions(spark, sf001).collect()
    assert {r.test for r in dec} == {"welch_two_sided", "welch_greater", "mann_whitney_greater",
                                     "paired_t", "wilcoxon"}


def test_resampling(spark, sf001):
    boot = {r.base: r for r in experiment.ab_bootstrap_interval(spark, sf001).collect()}
    for r in boot.values():
        assert r.ci_low_pct <= r.estimate_pct <= r.ci_high_pct
    perm = experiment.ab_permutation_test(spark, sf001).collect()[0]
    assert 0 < perm.p_value <= 1 and perm.permutations == 1000
    again = experiment.ab_permutation_test(spark, sf001).collect()[0]
    assert again.p_value == perm.p_value
