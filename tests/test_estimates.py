"""Estimates stay within their stated error, and the normality test agrees with its published formulas."""

import os
from collections import defaultdict

import numpy as np
import pytest

from marketlens.plans import experiment, shoppers
from tests.oracle import rows_of_sql


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_shoppers_per_city_within_two_percent(spark, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    exact = dict(rows_of_sql(data, "SELECT city, count(DISTINCT shopper_id) FROM shoppers GROUP BY city"))
    got = {r.city: r.approx_shoppers for r in shoppers.shoppers_per_city_approx(spark, data).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[city] - n) <= 0.02 * n for city, n in exact.items())


def normality_p(x):
    """Tail of the squared skewness and kurtosis scores, from the moments of ``x``."""
    n, d = len(x), x - x.mean()
    skew, kurt = (d**3).mean() / (d**2).mean() ** 1.5, (d**4).mean() / (d**2).mean() ** 2
    b = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w = np.sqrt(2 * (b - 1)) - 1
    of_skew = np.arcsinh(skew * np.sqrt((n + 1) * (n + 3) / (6 * (n - 2))) / np.sqrt(2 / (w - 1))) / np.sqrt(np.log(w) / 2)
    var = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    at = (kurt - 3 * (n - 1) / (n + 1)) / np.sqrt(var)
    s = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * np.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / s * (2 / s + np.sqrt(1 + 4 / s**2))
    of_kurt = (1 - 2 / (9 * a) - np.cbrt((1 - 2 / a) / (1 + at * np.sqrt(2 / (a - 4))))) / np.sqrt(2 / (9 * a))
    return np.exp(-(of_skew**2 + of_kurt**2) / 2)


def test_delivery_normality_matches_formulas(spark, sf001):
    values = defaultdict(list)
    for city, arm, x in rows_of_sql(sf001, experiment.ARM_VALUES_SQL):
        values[city, arm].append(x)
    got = {(r.city, r.experiment_group): r for r in experiment.delivery_normality_dagostino(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for key, x in values.items():
        if len(x) >= 8:
            assert got[key].n == len(x)
            assert got[key].p_value == pytest.approx(normality_p(np.array(x)), rel=1e-6, abs=1e-12)
