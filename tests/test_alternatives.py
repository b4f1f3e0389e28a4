"""One-sided forms of the tests and report options whose results differ from the default."""

from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from marketlens.operators import hypothesis as H
from marketlens.plans import films

A, B = [1.0, 4.0, 6.0, 9.0], [2.0, 3.0, 5.0, 7.0, 8.0]
DIFFERENCES = [1.0, -2.0, 3.0, 4.0, 5.0, -1.5]


@pytest.mark.parametrize("alternative", ["greater", "less", "two-sided"])
def test_mann_whitney_against_enumeration(spark, alternative):
    rows = spark.createDataFrame([("a", v) for v in A] + [("b", v) for v in B], "arm string, x double")
    wins = lambda a, b: sum(x > y for x in a for y in b)
    null = [wins(a, set(A + B) - set(a)) for a in combinations(A + B, len(A))]
    upper = sum(u >= wins(A, B) for u in null) / len(null)
    lower = sum(u <= wins(A, B) for u in null) / len(null)
    expected = {"greater": upper, "less": lower, "two-sided": min(1.0, 2 * min(upper, lower))}
    got = H.mann_whitney(rows, "x", "arm", "a", "b", [], alternative=alternative).first()
    assert got.method == "exact" and got.p_value == pytest.approx(expected[alternative])


@pytest.mark.parametrize("alternative", ["greater", "less", "two-sided"])
def test_wilcoxon_against_enumeration(spark, alternative):
    size = sorted(abs(d) for d in DIFFERENCES)
    w = sum(size.index(d) + 1 for d in DIFFERENCES if d > 0)
    null = [sum(rank for rank, up in enumerate(ups, 1) if up) for ups in product([0, 1], repeat=len(size))]
    upper, lower = (sum(s >= w for s in null) / len(null), sum(s <= w for s in null) / len(null))
    expected = {"greater": upper, "less": lower, "two-sided": min(1.0, 2 * min(upper, lower))}
    rows = spark.createDataFrame([(d,) for d in DIFFERENCES], "d double")
    got = H.wilcoxon_signed_rank(rows, "d", [], alternative=alternative).first()
    assert got.p_value == pytest.approx(expected[alternative])
    large = H.wilcoxon_signed_rank(rows, "d", [], exact_max_n=0, alternative=alternative).first()
    assert large.p_value == pytest.approx(expected[alternative], abs=0.1)


def test_one_sided_t_and_proportion_split_the_two_sided_value(spark):
    rows = spark.createDataFrame([(v,) for v in A], "x double")
    p = {a: H.one_sample_t(rows, "x", 3.0, [], a).first().p_value for a in ("two-sided", "greater", "less")}
    assert p["greater"] == pytest.approx(p["two-sided"] / 2) and p["less"] == pytest.approx(1 - p["greater"])
    shares = rows.select((F.col("x") > 3).alias("ok"))
    p = {a: H.proportion_z(shares, "ok", 0.5, [], a).first().p_value for a in ("two-sided", "greater", "less")}
    assert p["greater"] == pytest.approx(p["two-sided"] / 2) and p["less"] == pytest.approx(1 - p["greater"])


def test_first_word_has_no_gap_without_an_origin(spark):
    events = spark.createDataFrame([("f", "word", "a", 2.0), ("f", "word", "b", 5.0)],
                                   "movie string, type string, word string, minutes_in double")
    assert sorted(r.gap for r in films.word_gaps(events).collect()) == [2.0, 3.0]
    assert [r.gap for r in films.word_gaps(events, origin=None).orderBy("minutes_in").collect()] == [None, 3.0]
