"""Both directions of the delivery tests, and the effect by week."""

import datetime as dt
import os

import pytest

from marketlens.plans import delivery_effects, experiment
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_effect_by_week_matches_sql(spark, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = delivery_effects.delivery_effect_by_week(spark, data)
    assert_matches_sql(got.drop("p_value", "reject"), data, delivery_effects.DELIVERY_EFFECT_BY_WEEK_STATISTICS_SQL)


def effect(spark, control, test):
    start = dt.datetime(2024, 4, 1)
    rows = [(arm, float(x), start + dt.timedelta(days=day)) for arm, points in (("control", control), ("test", test))
            for day, x in points]
    table = spark.createDataFrame(rows, "experiment_group string, x double, assigned_at timestamp_ntz")
    return delivery_effects.effect_by_week(table).orderBy("week_start").collect()


def test_slopes_and_undefined_cases(spark):
    flat, steep = [(0, 5), (1, 6), (2, 5), (9, 5.5)], [(0, 5), (1, 7.5), (2, 9), (3, 11)]
    rows = effect(spark, flat, steep)
    assert [(r.week_start, r.n_control, r.n_test) for r in rows] == [(dt.date(2024, 4, 1), 3, 4), (dt.date(2024, 4, 8), 1, 0)]
    assert rows[0].slope_test == pytest.approx(1.95) and rows[0].reject and rows[1].difference is None
    undefined = [(flat, steep[:2]), (flat, [(1, 2), (1, 3), (1, 4)]), ([(0, 1), (1, 2), (2, 3)], [(0, 2), (1, 2), (2, 2)])]
    for control, test in undefined:
        row = effect(spark, control, test)[0]
        assert (row.slope_control, row.slope_test, row.z, row.p_value, row.reject) == (None,) * 5


def test_alternatives_agree_with_the_tests_they_extend(spark, sf001):
    got = {(r.city, r.test): r for r in delivery_effects.delivery_test_alternatives(spark, sf001).collect()}
    named = {"welch": ("t", "p_greater", experiment.delivery_welch_greater),
             "mann_whitney": ("u", "p_greater", experiment.delivery_mann_whitney),
             "paired_t": ("t", "p_two_sided", experiment.delivery_paired_ttest),
             "wilcoxon": ("w_plus", "p_two_sided", experiment.delivery_wilcoxon_signed_rank)}
    seen = 0
    for test, (statistic, p, query) in named.items():
        for row in query(spark, sf001).collect():
            new = got[row.city, test]
            assert new.statistic == pytest.approx(row[statistic]) and new[p] == pytest.approx(row.p_value, abs=1e-12)
            assert new.p_greater + new.p_less >= 1 - 1e-9
            seen += 1
    assert len(got) == seen + sum(test == "on_time" for _, test in got)
