"""Relational patterns shared by the reports.

Each function returns a lazy DataFrame.  The patterns are chosen so that no
group, however hot, is gathered into a single task: per-key reductions are
aggregates (partially combined before the shuffle) instead of windows over raw
rows, and global extremes travel as one-row tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (NULL lowest in each field).

    Implemented as ``max(struct(order..., rest...))`` per key, an ordinary
    aggregate that Spark combines map-side, so a key with many versions costs
    one running maximum, not a sorted partition.  Because the struct carries
    every column, fully identical rows collapse and the choice never depends
    on arrival order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in df.columns
                               if c not in keys]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, the first that Spark meets, as ``dropDuplicates(keys)`` keeps it.

    Spark shares the shuffles of two branches that both read this aggregate,
    but plans them twice behind ``dropDuplicates`` of some of the columns.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct()
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in rest]).select(*df.columns)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                    k: int) -> DataFrame:
    """At most ``k`` rows per group in ``order``; ties at the cut are cut.

    ``order`` must end in a unique tie-breaker for a deterministic result.
    Filtering directly on ``row_number`` lets Spark insert a per-partition
    group limit before the shuffle, so each group ships at most ``k`` rows.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= k).drop("_rn"))



def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row table (a global aggregate) on every row of ``df``.

    The row travels as a scalar subquery: Spark computes it once and embeds
    its value in the plan, so no join or shuffle of ``df`` is needed.
    """
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("_r")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])


def join_by_groups(left: DataFrame, right: DataFrame, by: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join per-group results on ``by``; with no groups both sides are one row.

    A group whose key is NULL matches itself, as it does in ``groupBy``.
    """
    if not by:
        return attach_one_row(left, right)
    other = right.withColumnsRenamed({c: f"_right_{c}" for c in by})
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in by))
    return left.join(other, same, how).drop(*(f"_right_{c}" for c in by))


def keep_equal_to_global(df: DataFrame, value: str | Column, agg: str = "max") -> DataFrame:
    """Rows whose ``value`` equals its global max (or min); all ties kept.

    The extreme is a scalar subquery, evaluated once.
    """
    v = F.col(value) if isinstance(value, str) else value
    extreme = (F.max if agg == "max" else F.min)(v)
    return df.where(v == df.agg(extreme).scalar())


def best_by(item: str | Column, measure: str | Column, nulls_first: bool = True,
            largest: bool = True) -> Column:
    """Aggregate: the ``item`` with the greatest (or least) ``measure``.

    Ties go to the smallest item.  With ``nulls_first`` a NULL measure ranks
    above every value, as in ``ORDER BY measure DESC`` of SQL databases that
    put NULLs first when descending.  Built on ``min_by`` over a struct key,
    so it is a mergeable aggregate rather than a window.
    """
    item = F.col(item) if isinstance(item, str) else item
    m = F.col(measure) if isinstance(measure, str) else measure
    signed = -m if largest else m
    null_rank = m.isNotNull() if nulls_first else m.isNull()
    return F.min_by(item, F.struct(null_rank, signed, item))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Keys that occur on more than one row, with their number of rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))
