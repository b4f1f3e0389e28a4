"""Resampling inference for two-arm experiments, run as distributed aggregates.

The rows are first dealt at random into a fixed number of blocks, each reduced
to its count and sum; replicates then weight or relabel whole blocks.  Rows of a
block are an arbitrary mix, so a mean over resampled blocks spreads like one
over resampled rows, while the work of a replicate doesn't grow with the rows.
Blocks, weights and labels come from hashes of ids and a seed, so results are
reproducible, independent of partitioning, and survive lost executors (a
recomputed task draws the same numbers).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.relational import attach_one_row

# Cumulative Poisson(1) probabilities P(K <= k) for k = 0..17: a uniform draw
# above k of them gives a Poisson(1) bootstrap weight of k.  What lies beyond is
# rarer than the draws can resolve.
POISSON1_CDF = [sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)) for k in range(18)]


def hash_uniform(*cols: Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of ``cols``."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def random_blocks(rows: DataFrame, value: str, row_id: str, blocks: int | Column, seed: int,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Rows dealt into ``blocks`` random blocks (per ``by``), with count ``_n`` and sum ``_s``."""
    block = F.pmod(F.xxhash64(F.col(row_id), F.lit(f"block {seed}")), F.lit(blocks))
    return rows.groupBy(*by, block.alias("_block")).agg(
        F.count(value).alias("_n"), F.sum(value).alias("_s"))


def _replicates(blocks: DataFrame, count: int) -> DataFrame:
    return blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("_rep"))


def bootstrap_relative_change(rows: DataFrame, value: str, arm: str, control: str, test: str,
                              row_id: str, replicates: int = 400, confidence: float = 0.95,
                              seed: int = 17, blocks: int = 4096) -> DataFrame:
    """Percentile bootstrap interval of the relative change in arm means.

    Poisson(1) weights per block and replicate approximate resampling with
    replacement within each arm (the Poisson bootstrap), which needs no
    per-arm numbering.  With 4096 blocks an arm, the width of the interval is
    within about 1% of that from single rows.  One row per base:
    ``control`` (change relative to the control mean) and ``test``.
    """
    u = hash_uniform(F.col(arm), F.col("_block"), F.col("_rep"), F.lit(seed))
    weight = sum((u > F.lit(c)).cast("int") for c in POISSON1_CDF)
    is_c = F.col(arm) == control
    is_t = F.col(arm) == test
    x = F.col(value)
    n, s = F.col("_w") * F.col("_n"), F.col("_w") * F.col("_s")
    reps = (_replicates(random_blocks(rows, value, row_id, blocks, seed, (arm,)), replicates)
            .withColumn("_w", weight).groupBy("_rep").agg(
                F.sum(F.when(is_c, n)).alias("_nc"), F.sum(F.when(is_c, s)).alias("_sc"),
                F.sum(F.when(is_t, n)).alias("_nt"), F.sum(F.when(is_t, s)).alias("_st")))
    mc, mt = F.try_divide(F.col("_sc"), F.col("_nc")), F.try_divide(F.col("_st"), F.col("_nt"))
    reps = reps.select(F.try_divide(100 * (mt - mc), mc).alias("control"),
                       F.try_divide(100 * (mt - mc), mt).alias("test"))
    point = rows.agg(F.avg(F.when(is_c, x)).alias("_mc"), F.avg(F.when(is_t, x)).alias("_mt"))
    lo, hi = (1 - confidence) / 2, 1 - (1 - confidence) / 2
    bounds = reps.agg(*[F.percentile(F.col(b), [lo, hi]).alias(f"_{b}") for b in ("control", "test")],
                      F.count(F.lit(1)).alias("replicates"))
    pm, pt = F.col("_mc"), F.col("_mt")
    est = {"control": F.try_divide(100 * (pt - pm), pm), "test": F.try_divide(100 * (pt - pm), pt)}
    both = attach_one_row(point, bounds)
    out = None
    for base in ("control", "test"):
        part = both.select(F.lit(base).alias("base"), est[base].alias("estimate_pct"),
                           F.col(f"_{base}")[0].alias("ci_low_pct"),
                           F.col(f"_{base}")[1].alias("ci_high_pct"),
                           F.lit(confidence).alias("confidence"), "replicates")
        out = part if out is None else out.unionByName(part)
    return out


def permutation_mean_diff(rows: DataFrame, value: str, arm: str, control: str, test: str,
                          row_id: str, permutations: int = 1000, seed: int = 29,
                          blocks: int = 4096, blocks_an_arm: int = 100) -> DataFrame:
    """Randomisation test of mean(control) - mean(test), two-sided.

    Each permutation relabels every block at random with the observed control
    share (a Bernoulli reassignment, the design of a randomised experiment),
    computes the difference of means, and the p-value is
    (1 + #{|permuted| >= |observed|}) / (1 + permutations).  There are at least
    ``blocks`` blocks, and so many more that the smaller arm can expect
    ``blocks_an_arm``.  A permutation that leaves an arm empty has no difference
    and is not counted.
    """
    x = F.col(value)
    is_c = F.col(arm) == control
    obs = rows.agg(F.count_if(is_c).alias("n_control"),
                   F.count_if(F.col(arm) == test).alias("n_test"),
                   (F.avg(F.when(is_c, x)) - F.avg(F.when(F.col(arm) == test, x))).alias("diff"))
    share = obs.select(F.try_divide(F.col("n_control"), F.col("n_control") + F.col("n_test"))
                       .alias("_share"))
    fake_c = hash_uniform(F.col("_block"), F.col("_rep"), F.lit(seed)) < F.col("_share")

    def mean(of: Column) -> Column:
        return F.try_divide(F.sum(F.when(of, F.col("_s"))), F.sum(F.when(of, F.col("_n"))))

    enough = F.ceil(F.try_divide(blocks_an_arm * (F.col("n_control") + F.col("n_test")), F.least("n_control", "n_test")))
    pool = random_blocks(attach_one_row(rows.where(is_c | (F.col(arm) == test)),
                                        obs.select(F.greatest(F.lit(blocks), enough).alias("_blocks"))),
                         value, row_id, F.col("_blocks"), seed)
    perms = (_replicates(pool, permutations).transform(lambda d: attach_one_row(d, share))
             .groupBy("_rep").agg((mean(fake_c) - mean(~fake_c)).alias("_d")))
    counted = attach_one_row(perms, obs.select("diff")).agg(
        F.count_if(F.abs("_d") >= F.abs("diff") - 1e-12).alias("_hits"),
        F.count("_d").alias("permutations"))
    return attach_one_row(obs, counted).select(
        "n_control", "n_test", F.col("diff").alias("mean_diff"), "permutations",
        ((F.col("_hits") + 1) / (F.col("permutations") + 1)).alias("p_value"))
