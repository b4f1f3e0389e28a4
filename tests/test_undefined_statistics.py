"""Groups without enough values or without spread have NULL statistics, not certain ones."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import density
from marketlens.operators import hypothesis as H


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up groups: constant over several partitions, a single value, and an ordinary one."""
    data = [("constant", "a" if i % 2 else "b", 0.1) for i in range(1000)] + [("single", "a", 3.0)]
    data += [("plain", "a" if i % 2 else "b", float(i * i % 17)) for i in range(40)]
    data += [(None, "a" if i % 2 else "b", float(i)) for i in range(20)]
    return spark.createDataFrame(data, "g string, arm string, x double").repartition(3)


def by_group(df):
    return {r["g"]: r for r in df.collect()}


@pytest.mark.parametrize("test, statistic", [
    (lambda d: H.one_sample_t(d, "x", 0.0, ["g"]), "t"),
    (lambda d: H.t_from_moments(d.groupBy("g").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"),
        H.spread(F.stddev_pop("x"), F.col("x")).alias("sigma")), 0.0), "t"),
    (lambda d: H.welch(d, "x", "arm", "a", "b", ["g"]), "t"),
    (lambda d: H.dagostino_pearson(d, "x", ["g"]), "k2"),
    (lambda d: H.shapiro_wilk(d, "x", ["g"]), "w"),
    (lambda d: H.mann_whitney(d, "x", "arm", "a", "b", ["g"]), "u"),
])
def test_null_for_constant_and_single_groups(rows, test, statistic):
    got = by_group(test(rows).withColumn("reject", H.decide(F.col("p_value"))))
    for group in ("constant", "single"):
        assert (got[group][statistic], got[group]["p_value"], got[group]["reject"]) == (None, None, None)
    assert got["plain"][statistic] is not None and 0 <= got["plain"]["p_value"] <= 1
    assert got[None]["p_value"] is not None


def test_wilcoxon_keeps_groups_of_zero_differences(rows):
    shifted = rows.withColumn("x", F.when(F.col("g") == "constant", 0.0).otherwise(F.col("x") - 2))
    got = by_group(H.wilcoxon_signed_rank(shifted, "x", ["g"]))
    zero = got["constant"]
    assert zero["n"] == 0 and zero["p_value"] is None and zero["statistic"] is None and zero["method"] is None
    assert got["single"]["n"] == 1 and got["single"]["p_value"] == 1
    assert got[None]["method"] == "exact"


def test_proportion_of_all_or_none(spark):
    rows = spark.createDataFrame([("all", True)] * 5 + [("some", True), ("some", False)], "g string, ok boolean")
    got = by_group(H.proportion_z(rows, "ok", 0.48, ["g"]))
    assert got["all"]["z"] is None and got["all"]["p_value"] is None
    assert got["some"]["p_value"] is not None


def test_constant_group_has_no_density_curve(rows):
    kept = {r["g"] for r in density.group_bandwidths(rows, "g", "x").collect()}
    assert kept == {"plain", None}
