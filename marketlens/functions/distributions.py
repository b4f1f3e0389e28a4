"""Tail probabilities for the statistical tests, vectorised over result rows.

Spark SQL has no error function or incomplete beta function, so these few
computations run as pandas UDFs.  They only ever see the reduced rows -- one
per tested group -- never the observations themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def norm_sf_value(z: float) -> float:
    """P(Z > z) for a standard normal Z."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _beta_fraction(a: float, b: float, x: float) -> float:
    """1 / (1 + d1 / (1 + d2 / (1 + ...))), the continued fraction of the incomplete beta function.

    Evaluated from its far end, at twice the depth each time until it stays the same.
    """
    depth, before, value = 64, math.inf, 1.0
    while abs(value - before) > 1e-15 * abs(value) and depth < 1 << 20:
        before, value = value, 1.0
        for n in range(depth, 0, -1):
            m = n // 2
            top = -(a + m) * (a + b + m) if n % 2 else m * (b - m)
            value = 1.0 + top * x / ((a + n - 1) * (a + n)) / value
        depth *= 2
    return 1.0 / value


def betainc_value(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_sf_value(t: float, df: float) -> float:
    """P(T > t) for Student's t with ``df`` (possibly fractional) degrees of freedom."""
    if math.isinf(t):
        return 0.0 if t > 0 else 1.0
    two_sided = betainc_value(df / 2.0, 0.5, df / (df + t * t))
    return 0.5 * two_sided if t > 0 else 1.0 - 0.5 * two_sided


def _map2(fn, a: pd.Series, b: pd.Series) -> pd.Series:
    out = np.full(len(a), np.nan)
    av, bv = a.to_numpy(dtype=float), b.to_numpy(dtype=float)
    for i in range(len(out)):
        if not (np.isnan(av[i]) or np.isnan(bv[i])):
            out[i] = fn(av[i], bv[i])
    return pd.Series(out)


@F.pandas_udf(T.DoubleType())
def _norm_sf(z: pd.Series) -> pd.Series:
    zv = z.to_numpy(dtype=float)
    return pd.Series([np.nan if np.isnan(v) else norm_sf_value(v) for v in zv])


@F.pandas_udf(T.DoubleType())
def _t_sf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _map2(t_sf_value, t, df)


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def norm_sf(z: Column) -> Column:
    """Column: P(Z > z); NULL stays NULL."""
    return F.when(z.isNotNull(), _nan_to_null(_norm_sf(z.cast("double"))))


def t_sf(t: Column, df: Column) -> Column:
    """Column: P(T_df > t); NULL when either input is NULL."""
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0),
                  _nan_to_null(_t_sf(t.cast("double"), df.cast("double"))))


def t_two_sided(t: Column, df: Column) -> Column:
    """Column: twice the tail beyond |t|, never above 1."""
    return at_most_one(2 * t_sf(F.abs(t), df))


def at_most_one(p: Column) -> Column:
    """Column: p capped at 1; NULL stays NULL, which ``least`` alone would turn into 1."""
    return F.when(p.isNotNull(), F.least(F.lit(1.0), p))


def dagostino_k2_value(n: float, skew: float, kurt: float) -> float:
    """D'Agostino-Pearson K^2 from n, skewness and (non-excess) kurtosis.

    Skewness goes through D'Agostino's transform to a normal z, kurtosis
    through Anscombe and Glynn's; K^2 is the sum of the squared z values.
    """
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    z_skew = delta * math.asinh(y / alpha)

    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (kurt - e) / math.sqrt(varb2)
    sqrtbeta1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                 * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / sqrtbeta1 * (2.0 / sqrtbeta1 + math.sqrt(1 + 4.0 / (sqrtbeta1 ** 2)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * math.sqrt(2 / (a - 4.0))
    if denom == 0:
        return float("nan")
    term2 = math.copysign(((1 - 2.0 / a) / abs(denom)) ** (1 / 3.0), denom)
    z_kurt = (term1 - term2) / math.sqrt(2 / (9.0 * a))
    return z_skew * z_skew + z_kurt * z_kurt


@F.pandas_udf(T.DoubleType())
def _dagostino_k2(n: pd.Series, skew: pd.Series, kurt: pd.Series) -> pd.Series:
    out = []
    for ni, si, ki in zip(n, skew, kurt):
        ok = not (pd.isna(ni) or pd.isna(si) or pd.isna(ki)) and ni >= 8
        out.append(dagostino_k2_value(float(ni), float(si), float(ki)) if ok else np.nan)
    return pd.Series(out, dtype=float)


def dagostino_k2(n: Column, skew: Column, kurt: Column) -> Column:
    """Column: K^2 of the D'Agostino-Pearson test; NULL when n < 8."""
    return _nan_to_null(_dagostino_k2(n.cast("double"), skew.cast("double"),
                                      kurt.cast("double")))


def mann_whitney_exact_sf_value(m: int, n: int, u: float) -> float:
    """P(U >= u) for the Mann-Whitney U of an arm of ``m`` against ``n`` without ties.

    The counts of U are the coefficients of the Gaussian binomial
    [m + n choose m]_q, built with exact integers one factor at a time.
    """
    m, n = int(m), int(n)
    if m > n:
        m, n = n, m
    size = m * n + 1
    coef = [0] * size
    coef[0] = 1
    for i in range(1, m + 1):
        step = n + i
        for k in range(size - 1, step - 1, -1):
            coef[k] -= coef[k - step]
        for k in range(i, size):
            coef[k] += coef[k - i]
    total = math.comb(m + n, m)
    start = max(0, math.ceil(u - 1e-9))
    if start >= size:
        return 0.0
    return sum(coef[start:]) / total


def wilcoxon_exact_cdf_value(doubled_ranks: list[int], statistic: float) -> float:
    """P(W+ <= statistic) over the 2^n equally likely sign choices.

    Ranks come doubled (so mid-ranks are whole numbers); a subset-sum count
    gives the exact null distribution of W+ for these ranks.
    """
    total = sum(doubled_ranks)
    ways = [0] * (total + 1)
    ways[0] = 1
    for r in doubled_ranks:
        for s in range(total, r - 1, -1):
            ways[s] += ways[s - r]
    limit = int(math.floor(2 * statistic + 1e-9))
    return sum(ways[:limit + 1]) / 2 ** len(doubled_ranks)



@F.pandas_udf(T.DoubleType())
def _mw_exact(m: pd.Series, n: pd.Series, u: pd.Series) -> pd.Series:
    out = []
    for mi, ni, ui in zip(m, n, u):
        out.append(np.nan if pd.isna(mi) or pd.isna(ni) or pd.isna(ui)
                   else mann_whitney_exact_sf_value(mi, ni, ui))
    return pd.Series(out, dtype=float)


@F.pandas_udf(T.DoubleType())
def _wilcoxon_exact(ranks: pd.Series, stat: pd.Series) -> pd.Series:
    out = []
    for r, s in zip(ranks, stat):
        if r is None or pd.isna(s) or len(r) == 0:
            out.append(np.nan)
        else:
            out.append(wilcoxon_exact_cdf_value([int(v) for v in r], float(s)))
    return pd.Series(out, dtype=float)


def mann_whitney_exact_sf(m: Column, n: Column, u: Column) -> Column:
    return _nan_to_null(_mw_exact(m.cast("long"), n.cast("long"), u.cast("double")))


def wilcoxon_exact_cdf(doubled_ranks: Column, statistic: Column) -> Column:
    return _nan_to_null(_wilcoxon_exact(doubled_ranks, statistic.cast("double")))


# Coefficients of Wichura's rational approximations to the normal quantile
# (AS 241, PPND16): numerator and denominator for the central region, the
# intermediate tail and the far tail, lowest power first.
_PPND16_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
             13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
             33430.575583588128105, 2509.0809287301226727]
_PPND16_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
             21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
             5226.495278852545925]
_PPND16_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
             3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
             0.0227238449892691845833, 7.7454501427834140764e-4]
_PPND16_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
             0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
             1.05075007164441684324e-9]
_PPND16_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
             0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
             2.71155556874348757815e-5, 2.01033439929228813265e-7]
_PPND16_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
             7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
             2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def norm_ppf(p: Column) -> Column:
    """Column: the standard normal quantile of p in (0, 1), as a JVM expression."""
    q = p - 0.5
    r_central = F.lit(0.180625) - q * q
    central = F.try_divide(q * _poly(_PPND16_A, r_central), _poly(_PPND16_B, r_central))
    r = F.sqrt(-F.log(F.when(q < 0, p).otherwise(1 - p)))
    near = F.try_divide(_poly(_PPND16_C, r - 1.6), _poly(_PPND16_D, r - 1.6))
    far = F.try_divide(_poly(_PPND16_E, r - 5.0), _poly(_PPND16_F, r - 5.0))
    tail = F.when(r <= 5.0, near).otherwise(far)
    return F.when(F.abs(q) <= 0.425, central).otherwise(F.when(q < 0, -tail).otherwise(tail))
