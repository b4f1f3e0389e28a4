"""Resampled blocks against resampled rows, on samples built here."""

import numpy as np

from marketlens.operators.resampling import bootstrap_relative_change, permutation_mean_diff


def _trial(spark, shift: float, n: int = 6000):
    rng = np.random.default_rng(5)
    arms = rng.integers(0, 2, n)
    values = rng.gamma(4.0, 10.0, n) + shift * arms
    rows = [(i, "test" if a else "control", float(v)) for i, (a, v) in enumerate(zip(arms, values))]
    return spark.createDataFrame(rows, "id long, arm string, x double"), arms, values


def test_interval_is_that_of_resampled_rows(spark):
    df, arms, values = _trial(spark, 5.0)
    rng = np.random.default_rng(6)
    control, test = values[arms == 0], values[arms == 1]
    changes = []
    for _ in range(2000):
        c, t = (rng.choice(v, len(v)).mean() for v in (control, test))
        changes.append(100 * (t - c) / c)
    low, high = np.quantile(changes, [0.025, 0.975])
    for blocks in (512, 4096):
        rows = bootstrap_relative_change(df, "x", "arm", "control", "test", "id", blocks=blocks).collect()
        got = {r.base: r for r in rows}["control"]
        assert abs(got.ci_low_pct - low) < 0.2 * (high - low)
        assert abs(got.ci_high_pct - high) < 0.2 * (high - low)


def test_permutations_of_blocks_tell_a_shift_from_none(spark):
    same, shifted = (permutation_mean_diff(_trial(spark, shift)[0], "x", "arm", "control", "test", "id",
                                           permutations=200, blocks=512).first().p_value
                     for shift in (0.0, 5.0))
    assert same > 0.05 and shifted < 0.01


def test_permutations_with_a_very_small_arm(spark):
    rows = spark.range(20_000).selectExpr("id", "IF(id < 2, 'control', 'test') AS arm", "IF(id % 2 = 0, 1.0D, -1.0D) AS x")
    got = permutation_mean_diff(rows, "x", "arm", "control", "test", "id", permutations=60).first()
    assert got.mean_diff == 0 and got.p_value == 1 and 0 < got.permutations <= 60
