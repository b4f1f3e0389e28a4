"""Differences between two states of one table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Rows that were added, removed or changed between two states with unique ``keys``.

    Returns the keys, ``change`` (``added``, ``removed`` or ``changed``),
    ``changed_columns`` (names of the differing ``compare`` columns in their
    order, joined by commas; NULL unless changed) and the rows of both states as
    structs ``old`` and ``new`` (NULL where there is none).  NULL equals NULL, in
    keys too.  The states meet in one full join on the keys.
    """
    before = old.select(*[F.col(k).alias(f"_old_{k}") for k in keys], F.struct(*old.columns).alias("old"))
    after = new.select(*[F.col(k).alias(f"_new_{k}") for k in keys], F.struct(*new.columns).alias("new"))
    same_key = reduce(and_, (F.col(f"_old_{k}").eqNullSafe(F.col(f"_new_{k}")) for k in keys))

    def differs(column: str) -> Column:
        return F.when(~F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}")), F.lit(column))

    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    names = F.when(both, F.concat_ws(",", *map(differs, compare)))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(names != "", "changed"))
    return (before.join(after, same_key, "full").withColumn("change", change).where("change IS NOT NULL")
            .select(*[F.when(F.col("old").isNull(), F.col(f"new.{k}")).otherwise(F.col(f"old.{k}")).alias(k) for k in keys],
                    "change", names.alias("changed_columns"), "old", "new"))
