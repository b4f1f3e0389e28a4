"""Grouped hypothesis tests as Spark jobs.

Each test reduces the observations of every group to a handful of moments or
rank sums with ordinary aggregates (combined before the shuffle), and only the
final per-group row goes through the tail-probability functions.  Inputs are
long-form DataFrames; NULL measures are ignored, so callers turn NaN into NULL
first.  Groups that are too small or constant get NULL statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.distributions import (at_most_one, dagostino_k2, mann_whitney_exact_sf, norm_ppf,
                                                norm_sf, t_sf, t_two_sided, wilcoxon_exact_cdf)
from marketlens.operators.ranks import mid_rank, value_counts_with_offsets
from marketlens.operators.relational import join_by_groups


def varies(x: Column) -> Column:
    """Aggregate: whether the group has two different values.

    Deviations of a constant group can come out slightly above zero when the
    moments of several tasks are merged, so they don't tell.
    """
    return F.coalesce(F.min(x) < F.max(x), F.lit(False))


def spread(moment: Column, x: Column) -> Column:
    """Aggregate ``moment`` (a deviation or variance) of x, exactly zero for a constant group."""
    return F.when(varies(x), moment).otherwise(moment * 0)


def _join(left: DataFrame, right: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    return join_by_groups(left, right, by, how)


# ---------------------------------------------------------------- t tests

def one_sample_t(df: DataFrame, value: str, mu: float, by: Sequence[str],
                 alternative: str = "two-sided") -> DataFrame:
    """n, mean, t = (mean - mu) / (s / sqrt n), df = n - 1 and p for the alternative."""
    by = list(by)
    x = F.col(value)
    agg = (df.where(x.isNotNull()).groupBy(*by)
           .agg(F.count(x).alias("n"), F.avg(x).alias("mean"), spread(F.stddev_samp(x), x).alias("_s")))
    ok = (F.col("n") >= 2) & (F.col("_s") > 0)
    t = F.when(ok, F.try_divide(F.col("mean") - F.lit(mu), F.col("_s") / F.sqrt(F.col("n"))))
    return (agg.withColumn("t", t)
            .withColumn("df", (F.col("n") - 1).cast("bigint"))
            .withColumn("p_value", p_for(F.col("t"), F.col("df"), alternative))
            .drop("_s"))


def t_from_moments(summary: DataFrame, mu: float) -> DataFrame:
    """The same t from n, mean and population deviation ``sigma``.

    t = (mean - mu) sqrt(n - 1) / sigma, positive when the mean is above mu,
    with the two-sided p-value capped at 1.
    """
    ok = (F.col("n") >= 2) & (F.col("sigma") > 0)
    t = F.when(ok, F.try_divide((F.col("mean") - F.lit(mu)) * F.sqrt(F.col("n") - 1),
                                F.col("sigma")))
    return (summary.withColumn("t", t)
            .withColumn("df", (F.col("n") - 1).cast("bigint"))
            .withColumn("p_value", t_two_sided(F.col("t"), F.col("df"))))


def arm_moments(df: DataFrame, value: str, arm: str, a: str, b: str, by: Sequence[str],
                prefix: tuple[str, str] = ("a", "b"), extra: bool = False) -> DataFrame:
    """Per group: n, mean, sample variance of each arm in one conditional pass.

    With ``extra`` it also returns skewness and (non-excess) kurtosis per arm
    from population central moments.
    """
    by = list(by)
    x = F.col(value)
    cols = []
    for name, label in zip(prefix, (a, b)):
        v = F.when(F.col(arm) == label, x)
        cols += [F.count(v).alias(f"n_{name}"), F.avg(v).alias(f"mean_{name}"),
                 spread(F.var_samp(v), v).alias(f"var_{name}")]
        if extra:
            cols += [spread(F.var_pop(v), v).alias(f"m2_{name}"), F.skewness(v).alias(f"skew_{name}"),
                     (F.kurtosis(v) + 3).alias(f"kurt_{name}")]
    return df.groupBy(*by).agg(*cols)


def welch_columns(pa: str = "a", pb: str = "b") -> dict[str, Column]:
    """t and Welch-Satterthwaite df of arm ``pa`` minus arm ``pb``."""
    ea = F.col(f"var_{pa}") / F.col(f"n_{pa}")
    eb = F.col(f"var_{pb}") / F.col(f"n_{pb}")
    ok = (F.col(f"n_{pa}") >= 2) & (F.col(f"n_{pb}") >= 2) & ((ea + eb) > 0)
    t = F.when(ok, F.try_divide(F.col(f"mean_{pa}") - F.col(f"mean_{pb}"), F.sqrt(ea + eb)))
    dof = F.when(ok, F.try_divide(
        (ea + eb) * (ea + eb),
        F.try_divide(ea * ea, F.col(f"n_{pa}") - 1) + F.try_divide(eb * eb, F.col(f"n_{pb}") - 1)))
    return {"t": t, "df": dof}


def welch(df: DataFrame, value: str, arm: str, a: str, b: str, by: Sequence[str],
          alternative: str = "two-sided") -> DataFrame:
    """Welch's unequal-variance t-test of arm ``a`` minus arm ``b`` per group."""
    m = arm_moments(df, value, arm, a, b, by)
    for name, c in welch_columns().items():
        m = m.withColumn(name, c)
    return m.withColumn("p_value", p_for(F.col("t"), F.col("df"), alternative))


def p_for(t: Column, dof: Column, alternative: str) -> Column:
    if alternative == "two-sided":
        return t_two_sided(t, dof)
    if alternative == "greater":
        return t_sf(t, dof)
    if alternative == "less":
        return t_sf(-t, dof)
    raise ValueError(alternative)


# ------------------------------------------------------------ normality

def dagostino_columns(n: Column, skew: Column, kurt: Column, m2: Column) -> dict[str, Column]:
    """D'Agostino's skewness z, Anscombe-Glynn kurtosis z, K^2 and its p-value.

    ``kurt`` is the non-excess kurtosis m4 / m2^2.  NULL when n < 8 or the
    values have no spread.  The transforms run on the one reduced row per
    group; only groups that qualify pass their moments in.
    """
    ok = (n >= 8) & (m2 > 0)
    k2 = F.when(ok, dagostino_k2(F.when(ok, n), F.when(ok, skew), F.when(ok, kurt)))
    return {"k2": k2, "p_value": F.exp(-k2 / 2)}


def dagostino_pearson(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """n, skewness, kurtosis (non-excess), K^2 and p per group."""
    by = list(by)
    x = F.col(value)
    m = (df.where(x.isNotNull()).groupBy(*by).agg(
        F.count(x).alias("n"), spread(F.var_pop(x), x).alias("_m2"),
        F.skewness(x).alias("skewness"), (F.kurtosis(x) + 3).alias("kurtosis")))
    cols = dagostino_columns(F.col("n"), F.col("skewness"), F.col("kurtosis"), F.col("_m2"))
    ok = F.col("_m2") > 0
    return (m.withColumn("skewness", F.when(ok, F.col("skewness")))
            .withColumn("kurtosis", F.when(ok, F.col("kurtosis")))
            .withColumn("k2", cols["k2"]).withColumn("p_value", cols["p_value"]).drop("_m2"))


# Royston's (1995) polynomial corrections for the two largest Shapiro-Wilk
# weights, in powers of 1 / sqrt(n), lowest power first.
_SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
# Royston's normalising transform of W: mean and log-deviation polynomials
# for 4 <= n <= 11 (in n) and n >= 12 (in log n), and gamma for small n.
_SW_SMALL_GAMMA = [-2.273, 0.459]
_SW_SMALL_MEAN = [0.5440, -0.39978, 0.025054, -6.714e-4]
_SW_SMALL_LOGSD = [1.3822, -0.77857, 0.062767, -0.0020322]
_SW_LARGE_MEAN = [-1.5861, -0.31082, -0.083751, 0.0038915]
_SW_LARGE_LOGSD = [-0.4803, -0.082676, 0.0030302]


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def _normal_position(i: Column, n: Column) -> Column:
    """Expected i-th smallest of n standard normal values (Blom's approximation)."""
    return norm_ppf((i - 0.375) / (n + 0.25))


def shapiro_wilk(df: DataFrame, value: str, by: Sequence[str],
                 large: int = 5000, run_block: int = 4096) -> DataFrame:
    """Shapiro-Wilk W with Royston's approximate weights and p-value per group.

    Positions come from the distributed value counts, so no group is sorted in
    one task; a run of tied rows is cut into blocks of ``run_block`` positions
    that are dealt over the tasks.  The expected normal order statistics m_i
    are a JVM expression of (i, n).  All weights are m_i times one factor but
    for the two at each end, which are set apart in the final row of a group:
    one pass over the positions gives both sum(m_i^2) and sum(m_i x_i).
    """
    by = list(by)
    x = F.col(value)
    data = df.where(x.isNotNull())
    stats = data.groupBy(*by).agg(F.count(x).alias("n"), F.avg(x).alias("_mean"),
                                  (spread(F.var_pop(x), x) * F.count(x)).alias("_ssq"))
    runs = _join(value_counts_with_offsets(data, by, value), stats, by)
    start = F.col("before") + F.col("_block") * run_block
    pos = (runs.withColumn("_block", F.explode(F.sequence(
               F.lit(0).cast("bigint"), F.floor((F.col("t") - 1) / run_block))))
           .repartition(*by, value, "_block")
           .select(*by, "n", "_ssq", (x - F.col("_mean")).alias("_x"), F.explode(F.sequence(
               start + 1, F.least(start + run_block, F.col("before") + F.col("t")))).alias("i"))
           .withColumn("_m", _normal_position(F.col("i"), F.col("n"))))
    i, n = F.col("i"), F.col("n")
    res = pos.groupBy(*by, "n", "_ssq").agg(
        F.sum(F.col("_m") * F.col("_m")).alias("_mm"), F.sum(F.col("_m") * F.col("_x")).alias("_mx"),
        (F.max("_x") - F.min("_x")).alias("_outer"),
        (F.max(F.when(i == n - 1, F.col("_x"))) - F.max(F.when(i == 2, F.col("_x")))).alias("_inner"))

    nd = F.col("n").cast("double")
    u = 1 / F.sqrt(nd)
    big = n > 5
    res = (res.withColumn("_mn", _normal_position(n, n))
           .withColumn("_mn1", F.when(big, _normal_position(n - 1, n)).otherwise(0.0))
           .withColumn("_an", F.when(n == 3, F.lit(math.sqrt(0.5))).otherwise(
               F.try_divide(F.col("_mn"), F.sqrt("_mm")) + _poly(_SW_C1, u)))
           .withColumn("_an1", F.when(big, F.try_divide(F.col("_mn1"), F.sqrt("_mm"))
                                      + _poly(_SW_C2, u)).otherwise(0.0)))
    an, an1, mn, mn1 = F.col("_an"), F.col("_an1"), F.col("_mn"), F.col("_mn1")
    outer, inner = F.col("_outer"), F.coalesce("_inner", F.lit(0.0))
    phi = F.try_divide(F.col("_mm") - 2 * mn * mn - 2 * mn1 * mn1, 1 - 2 * an * an - 2 * an1 * an1)
    middle = F.when(n == 3, F.lit(0.0)).otherwise(F.try_divide(
        F.col("_mx") - mn * outer - mn1 * inner, F.sqrt(phi)))
    res = res.withColumn("_num", an * outer + an1 * inner + middle)
    ok = (F.col("n") >= 3) & (F.col("_ssq") > 0)
    res = res.withColumn("w", F.when(ok, at_most_one(F.try_divide(
        F.col("_num") * F.col("_num"), F.col("_ssq")))))
    ln1w = F.log1p(-F.col("w"))
    res = res.withColumn("_ln1w", ln1w).withColumn("_gamma", _poly(_SW_SMALL_GAMMA, nd))
    lnn = F.log(nd)
    z = (F.when(F.col("n") <= 11, F.try_divide(
            -F.log(F.col("_gamma") - F.col("_ln1w")) - _poly(_SW_SMALL_MEAN, nd),
            F.exp(_poly(_SW_SMALL_LOGSD, nd))))
         .otherwise(F.try_divide(F.col("_ln1w") - _poly(_SW_LARGE_MEAN, lnn),
                                 F.exp(_poly(_SW_LARGE_LOGSD, lnn)))))
    res = res.withColumn("_z", F.when(F.col("w").isNotNull() & (F.col("n") > 3), z))
    p3 = F.greatest(F.lit(0.0), 6 / math.pi * (F.asin(F.sqrt("w")) - F.lit(math.pi / 3)))
    p = (F.when(F.col("w").isNull(), F.lit(None).cast("double"))
         .when(F.col("n") == 3, p3)
         .when((F.col("n") <= 11) & (F.col("_ln1w") >= F.col("_gamma")), F.lit(0.0))
         .otherwise(norm_sf(F.col("_z"))))
    return res.select(*by, "n", "w", at_most_one(p).alias("p_value"),
                      (F.col("n") > large).alias("large_sample"))


# ------------------------------------------------------------ rank tests

def mann_whitney(df: DataFrame, value: str, arm: str, a: str, b: str, by: Sequence[str],
                 exact_max_arm: int = 8, exact_max_n: int = 1000,
                 alternative: str = "greater") -> DataFrame:
    """Mann-Whitney U of arm ``a`` against ``b``; by default whether ``a`` tends larger.

    ``alternative`` is "greater", "less" or "two-sided"; ``z`` is large when the
    data speak for it.

    Pooled mid-ranks come from distributed value counts; U, the tie term and
    the sizes are sums over distinct values.  Small tie-free groups get the
    exact null distribution, others the normal approximation with a 0.5
    continuity correction.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull() & F.col(arm).isin(a, b))
    vc = value_counts_with_offsets(rows, by, value, {"_ca": F.col(arm) == a})
    per = vc.groupBy(*by).agg(
        F.sum(F.col("_ca") * mid_rank()).alias("_ra"),
        F.sum("_ca").alias("n_a"), (F.sum("t") - F.sum("_ca")).alias("n_b"),
        F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("_ties"),
        F.max("t").alias("_maxt"))
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    big_n = na + nb
    u = F.col("_ra") - na * (na + 1) / 2
    sigma2 = na * nb / 12.0 * (big_n + 1 - F.try_divide(F.col("_ties"), big_n * (big_n - 1)))
    towards = {"greater": u, "less": na * nb - u, "two-sided": F.greatest(u, na * nb - u)}[alternative]
    sides = 2 if alternative == "two-sided" else 1
    z = F.try_divide(towards - na * nb / 2 - 0.5, F.sqrt(sigma2))
    exact = ((F.col("_maxt") == 1) & (F.least("n_a", "n_b") <= exact_max_arm)
             & (big_n <= exact_max_n))
    valid = (F.col("n_a") > 0) & (F.col("n_b") > 0)
    return per.select(
        *by, F.col("n_a").cast("bigint").alias("n_a"), F.col("n_b").cast("bigint").alias("n_b"),
        F.when(valid & (sigma2 > 0), u).alias("u"),
        F.when(valid & (sigma2 > 0), z).alias("z"),
        # Python UDFs run on every row whatever the CASE, so the exact
        # distribution only receives inputs where the exact method applies.
        at_most_one(sides * F.when(valid & exact, mann_whitney_exact_sf(
            F.when(valid & exact, F.col("n_a")), F.col("n_b"), towards))
            .when(valid & (sigma2 > 0), norm_sf(z))).alias("p_value"),
        F.when(valid & (exact | (sigma2 > 0)),
               F.when(exact, F.lit("exact")).otherwise(F.lit("asymptotic"))).alias("method"))


def wilcoxon_signed_rank(df: DataFrame, diff: str, by: Sequence[str],
                         exact_max_n: int = 50, alternative: str = "two-sided") -> DataFrame:
    """Wilcoxon signed-rank test of paired differences against zero.

    ``alternative`` is "two-sided", "greater" (differences tend above zero) or
    "less"; ``statistic`` is the rank sum that is small when the data speak for it.

    Zero differences are dropped and absolute differences get mid-ranks from
    distributed value counts.  Up to ``exact_max_n`` pairs the p-value counts
    all sign assignments over the actual mid-ranks; those groups are small by
    that bound, so their ranks can be gathered.  Larger groups use the normal
    approximation with the tie correction.
    """
    by = list(by)
    d = F.col(diff)
    rows = df.where(d.isNotNull() & (d != 0)).select(*by, F.abs(d).alias("_ad"),
                                                     (d > 0).alias("_pos"))
    vc = value_counts_with_offsets(rows, by, "_ad", {"_np": F.col("_pos")})
    per = vc.groupBy(*by).agg(
        F.sum("t").alias("n"),
        F.sum(F.col("_np") * mid_rank()).alias("w_plus"),
        F.sum((F.col("t") - F.col("_np")) * mid_rank()).alias("w_minus"),
        F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("_ties"))
    small = (join_by_groups(vc, per.where(F.col("n") <= exact_max_n).select(*by), by, "left_semi")
             if by else vc.where(F.lit((per.first()["n"] or 0) <= exact_max_n)))
    ranks = small.select(*by, F.explode(F.array_repeat(
        (2 * mid_rank()).cast("int"), F.col("t").cast("int"))).alias("_r2"))
    gathered = ranks.groupBy(*by).agg(F.collect_list("_r2").alias("_ranks"))
    # A group whose differences are all zero has no ranks but keeps its row, with n = 0.
    groups = df.where(d.isNotNull()).groupBy(*by).agg(F.count(d).alias("_pairs"))
    res = join_by_groups(groups, join_by_groups(per, gathered, by, "left"), by, "left")
    res = res.withColumn("n", F.coalesce("n", F.lit(0)))
    nn = F.col("n").cast("double")
    stat = {"two-sided": F.least("w_plus", "w_minus"), "greater": F.col("w_minus"),
            "less": F.col("w_plus")}[alternative]
    sides = 2 if alternative == "two-sided" else 1
    var = nn * (nn + 1) * (2 * nn + 1) / 24.0 - F.col("_ties") / 48.0
    z = F.try_divide(stat - nn * (nn + 1) / 4.0, F.sqrt(var))
    exact = F.col("n").between(1, exact_max_n)
    p = at_most_one(sides * F.when(exact, wilcoxon_exact_cdf(F.when(exact, F.col("_ranks")), stat))
                    .otherwise(norm_sf(-z)))
    return res.select(*by, F.col("n").cast("bigint").alias("n"), "w_plus", "w_minus",
                      stat.alias("statistic"), p.alias("p_value"),
                      F.when(exact, F.lit("exact")).when(F.col("n") > 0, F.lit("asymptotic"))
                      .alias("method"))


# ------------------------------------------------------------ proportions

def proportion_z(df: DataFrame, success: str, p0: float, by: Sequence[str],
                 alternative: str = "two-sided") -> DataFrame:
    """z-test of a share against ``p0`` with the sample share in the variance."""
    by = list(by)
    m = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                            F.count_if(F.col(success)).alias("successes"))
    share = F.col("successes") / F.col("n")
    ok = (share > 0) & (share < 1)
    z = F.when(ok, F.try_divide(share - F.lit(p0), F.sqrt(share * (1 - share) / F.col("n"))))
    tail = {"two-sided": lambda v: at_most_one(2 * norm_sf(F.abs(v))),
            "greater": norm_sf, "less": lambda v: norm_sf(-v)}[alternative]
    return (m.withColumn("share", share.cast("double")).withColumn("z", z)
            .withColumn("p_value", tail(F.col("z"))))


def decide(p: Column, alpha: float = 0.05) -> Column:
    """True when p is strictly below alpha; NULL stays NULL."""
    return p < F.lit(alpha)
