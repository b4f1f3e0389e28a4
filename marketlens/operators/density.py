"""Per-group Gaussian kernel density curves on a fixed grid.

Work is distinct values x grid points, never rows x grid points: equal
values are collapsed into weights first.  The approximate form goes further
and spreads each value's weight linearly onto a fine lattice of spacing
``h / lattice_per_bandwidth``.  For a Gaussian kernel, linear binning moves
each term by about (z^2 - 1) / (8 L^2) of itself at z bandwidths away -- under
0.4% within two bandwidths at L = 10 -- and the farther terms are small next
to the curve's peak.  The lattice size depends on the data's spread in
bandwidths, not on the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2 * math.pi)


def group_bandwidths(df: DataFrame, by: str, value: str) -> DataFrame:
    """n, sample deviation, min, max and Scott bandwidth h = s n^(-1/5) per group.

    Groups with fewer than two values or no spread are dropped: they have no
    curve.
    """
    stats = df.groupBy(by).agg(
        F.count(value).alias("_n"), F.stddev_samp(value).alias("_s"),
        F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    return (stats.where((F.col("_n") >= 2) & (F.col("_lo") < F.col("_hi")))
            .withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))))


def _grid(points: int):
    return F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")


def _evaluate(weighted: DataFrame, by: str, points: int, out: str,
              reach_bandwidths: float | None) -> DataFrame:
    """Sum weighted kernels at grid points x_i = lo + i (hi - lo) / points.

    With ``reach_bandwidths`` each support point only visits grid points
    within that many bandwidths (the kernel is below 1e-20 of its peak
    beyond 9.6 bandwidths); the grid indices are computed per point.
    """
    step = (F.col("_hi") - F.col("_lo")) / F.lit(points)
    if reach_bandwidths is None:
        pairs = weighted.select("*", _grid(points))
    else:
        first = F.greatest(F.lit(0), F.ceil((F.col("_v") - reach_bandwidths * F.col("_h")
                                             - F.col("_lo")) / step).cast("int"))
        last = F.least(F.lit(points - 1), F.floor((F.col("_v") + reach_bandwidths * F.col("_h")
                                                   - F.col("_lo")) / step).cast("int"))
        pairs = (weighted.where(first <= last)
                 .select("*", F.explode(F.sequence(first, last)).alias("i")))
    x = F.col("_lo") + F.col("i") * step
    z = (x - F.col("_v")) / F.col("_h")
    term = F.col("_w") * F.exp(-0.5 * z * z)
    summed = pairs.groupBy(by, "i").agg(
        F.sum(term).alias("_k"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
        F.first("_n").alias("_n"), F.first("_h").alias("_h"))
    if reach_bandwidths is not None:
        # Grid points no support point reaches still get a row, with density 0.
        grid = (weighted.select(by, "_lo", "_hi", "_n", "_h").dropDuplicates([by])
                .select("*", _grid(points)))
        summed = (grid.join(summed.select(by, "i", "_k"), [by, "i"], "left")
                  .withColumn("_k", F.coalesce("_k", F.lit(0.0))))
    return (summed.select(
        by, F.col("i").cast("int").alias("i"),
        (F.col("_lo") + F.col("i") * (F.col("_hi") - F.col("_lo")) / F.lit(points)).alias("x"),
        (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(SQRT_2PI))).alias(out)))


def kernel_density(df: DataFrame, by: str, value: str, points: int = 500) -> DataFrame:
    """Exact Gaussian KDE per group: every distinct value against every grid point."""
    bw = group_bandwidths(df, by, value)
    weights = (df.where(F.col(value).isNotNull()).groupBy(by, value)
               .agg(F.count(F.lit(1)).cast("double").alias("_w"))
               .withColumnRenamed(value, "_v"))
    weighted = weights.join(bw, by)
    return _evaluate(weighted, by, points, "density", None)


def kernel_density_approx(df: DataFrame, by: str, value: str, points: int = 500,
                          lattice_per_bandwidth: int = 10,
                          reach_bandwidths: float = 9.6) -> DataFrame:
    """Gaussian KDE per group from linearly binned weights on a fine lattice."""
    bw = group_bandwidths(df, by, value)
    delta = F.col("_h") / F.lit(lattice_per_bandwidth)
    pos = (F.col(value) - F.col("_lo")) / delta
    placed = (df.where(F.col(value).isNotNull()).select(by, value).join(bw, by)
              .select(by, F.floor(pos).cast("long").alias("_j"),
                      (pos - F.floor(pos)).alias("_f")))
    lower = placed.select(by, F.col("_j"), (1 - F.col("_f")).alias("_w"))
    upper = placed.select(by, (F.col("_j") + 1).alias("_j"), F.col("_f").alias("_w"))
    lattice = (lower.unionByName(upper).groupBy(by, "_j").agg(F.sum("_w").alias("_w"))
               .where(F.col("_w") > 0).join(bw, by)
               .withColumn("_v", F.col("_lo") + F.col("_j") * F.col("_h")
                           / F.lit(lattice_per_bandwidth)))
    return _evaluate(lattice, by, points, "approx_density", reach_bandwidths)
