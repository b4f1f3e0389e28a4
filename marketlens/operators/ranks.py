"""Exact ranks and order statistics without one task per group.

``Window.partitionBy(group).orderBy(x)`` sorts a whole group in one task; a
group holding a third of the data would stall the job.  Here the rows are
first reduced to one row per distinct value (with its count), each group's
distinct values are cut into ``buckets`` ranges of about equal row counts,
and running counts are taken inside each range plus an offset per range from
a tiny table of range totals.  The ranges only balance the work: the counts,
and so every rank and order statistic, are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.relational import join_by_groups


def value_counts_with_offsets(df: DataFrame, by: Sequence[str], value: str,
                              weights: dict[str, Column] | None = None,
                              buckets: int = 64, fine_bins: int = 65536) -> DataFrame:
    """One row per (group, distinct value) with ``t`` rows and ``before`` rows below.

    ``weights`` adds further per-value counts, given as boolean conditions
    counted per value.  NULL values are ignored.  Output columns: ``by``,
    ``value``, ``t``, weight names and ``before`` (rows of the group with a
    smaller value).

    The work ranges come from deterministic aggregates only: each group's
    exact minimum and maximum split its values into ``fine_bins`` equal-width
    bins (floor of a scaled difference, which never reorders values), and
    consecutive bins are grouped into ``buckets`` ranges of about equal row
    counts.  A recomputed task therefore always assigns a value to the same
    range, whatever order partial results arrive in.
    """
    by = list(by)
    weights = weights or {}
    rows = df.where(F.col(value).isNotNull())
    vc = rows.groupBy(*by, value).agg(
        F.count(F.lit(1)).alias("t"),
        *[F.count_if(w).alias(n) for n, w in weights.items()])
    span = vc.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    x, lo, hi = F.col(value), F.col("_lo"), F.col("_hi")
    fine = F.when(hi > lo, F.least(F.floor((x - lo) / (hi - lo) * F.lit(float(fine_bins))),
                                   F.lit(fine_bins - 1))).otherwise(F.lit(0)).cast("int")
    binned = join_by_groups(vc, span, by).withColumn("_f", fine).drop("_lo", "_hi")
    per_bin = binned.groupBy(*by, "_f").agg(F.sum("t").alias("_ft"))
    before_bin = Window.partitionBy(*by).orderBy("_f").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    ranges = per_bin.select(
        *by, "_f",
        F.floor(F.coalesce(F.sum("_ft").over(before_bin), F.lit(0)) * F.lit(buckets)
                / F.sum("_ft").over(whole)).cast("int").alias("_b"))
    bucketed = join_by_groups(binned, ranges, [*by, "_f"]).drop("_f")
    totals = bucketed.groupBy(*by, "_b").agg(F.sum("t").alias("_bt"))
    tw = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_b", F.coalesce(F.sum("_bt").over(tw), F.lit(0)).alias("_off"))
    iw = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inner = bucketed.withColumn("_in", F.coalesce(F.sum("t").over(iw), F.lit(0)))
    return (join_by_groups(inner, offsets, [*by, "_b"])
            .select(*by, value, "t", *weights.keys(),
                    (F.col("_off") + F.col("_in")).alias("before")))


def mid_rank(t: str = "t", before: str = "before") -> Column:
    """Mid-rank of a value with ``t`` tied rows and ``before`` smaller rows."""
    return F.col(before) + (F.col(t) + 1) / 2.0


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str], buckets: int = 64) -> DataFrame:
    """Quantiles by linear interpolation at position (n - 1) p, counted from 0.

    The two order statistics around each position are picked with one
    aggregate over the value counts, so no group is ever sorted in one task.
    Groups with no values are absent.
    """
    by = list(by)
    vc = value_counts_with_offsets(df, by, value, buckets=buckets)
    n = vc.groupBy(*by).agg(F.sum("t").alias("_n"))
    pos = {}
    for p, name in zip(probs, names):
        exact = (F.col("_n") - 1) * F.lit(float(p))
        lo = F.floor(exact)
        pos[name] = (lo, F.least(lo + 1, F.col("_n") - 1), exact - lo)
    targets = n.select(*by, "_n", *[
        c.alias(f"_{name}_{part}") for name, cols in pos.items()
        for part, c in zip(("lo", "hi", "frac"), cols)])
    joined = join_by_groups(vc, targets, by)

    def covering(k: str) -> Column:
        return F.max(F.when((F.col("before") <= F.col(k))
                            & (F.col(k) < F.col("before") + F.col("t")), F.col(value)))

    picked = joined.groupBy(*by).agg(
        *[covering(f"_{name}_{part}").alias(f"_{name}_{part}v")
          for name in names for part in ("lo", "hi")],
        *[F.first(f"_{name}_frac").alias(f"_{name}_frac") for name in names])
    return picked.select(*by, *[
        (F.col(f"_{name}_lov") + F.col(f"_{name}_frac")
         * (F.col(f"_{name}_hiv") - F.col(f"_{name}_lov"))).alias(name) for name in names])
