import os

import pytest

from marketlens.plans import drinks, films, survey
from tests.oracle import assert_matches_sql, rows_of_spark, rows_of_sql

CASES = [
    (survey, "survey_preview"), (survey, "survey_describe_categorical"),
    (survey, "survey_duplicate_customers"), (survey, "survey_customers_by_gender"),
    (survey, "purchase_amount_by_category"), (survey, "purchase_amount_describe"),
    (survey, "survey_age_frequency"), (survey, "purchase_amount_histogram"),
    (survey, "season_color_coverage"), (survey, "season_active_customers"),
    (survey, "item_season_counts"), (survey, "category_season_association"),
    (survey, "item_letter_frequency"),
    (drinks, "drink_metric_leaders"), (drinks, "zero_alcohol_countries"),
    (films, "film_death_ratio"), (films, "film_word_counts"), (films, "film_word_labels"),
    (films, "film_label_counts"), (films, "film_word_gaps"), (films, "film_negative_gaps"),
    (films, "film_gap_distribution"), (films, "film_gap_density_histogram"),
    (films, "film_gap_kernel_density"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, module, name, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(getattr(module, name)(spark, data), data,
                       getattr(module, name.upper() + "_SQL"), rel=1e-6)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_kernel_density_approx_within_bound(spark, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           rows_of_spark(films.film_gap_kernel_density_approx(spark, data))}
    exact = {(r[0], r[1]): (r[2], r[3]) for r in
             rows_of_sql(data, films.FILM_GAP_KERNEL_DENSITY_SQL)}
    assert got.keys() == exact.keys()
    peak = {}
    for (movie, _), (_, d) in exact.items():
        peak[movie] = max(peak.get(movie, 0.0), d)
    for k, (x, d) in exact.items():
        gx, gd = got[k]
        assert abs(gx - x) <= 1e-9 * max(1.0, abs(x))
        assert abs(gd - d) <= 0.01 * d + 1e-3 * peak[k[0]], (k, gd, d)
