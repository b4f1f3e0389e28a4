"""Data-quality checks: declared table rules counted as a batch job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.relational import attach_one_row


def check_constraints(df: DataFrame, unique: dict[str, Sequence[str]] | None = None,
                      not_null: dict[str, str] | None = None,
                      checks: dict[str, Column] | None = None) -> DataFrame:
    """Rows breaking each rule, one output row per rule (``rule``, ``violations``).

    ``unique`` maps a rule name to key columns: every row whose key occurs
    more than once counts (a NULL key passes, as in SQL UNIQUE).
    ``not_null`` maps a rule name to a column.  ``checks`` maps a rule name
    to a condition rows must meet; a NULL condition passes, as in SQL CHECK.
    A row breaking several rules counts under each.  Rules appear in the
    order given, unique rules first.
    """
    unique, not_null, checks = unique or {}, not_null or {}, checks or {}
    row_rules = {**{n: F.col(c).isNull() for n, c in not_null.items()},
                 **{n: F.coalesce(~cond, F.lit(False)) for n, cond in checks.items()}}
    parts = []
    for name, keys in unique.items():
        per_key = (df.where(F.greatest(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1
                            else F.col(keys[0]).isNotNull())
                   .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
        parts.append(per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))),
                                            F.lit(0)).cast("bigint").alias(name)))
    if row_rules:
        parts.append(df.agg(*[F.count_if(c).alias(n) for n, c in row_rules.items()]))
    totals = parts[0]
    for p in parts[1:]:
        totals = attach_one_row(totals, p)
    names = list(unique) + list(row_rules)
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations"))
                      for n in names])
    return totals.select(F.inline(pairs))
