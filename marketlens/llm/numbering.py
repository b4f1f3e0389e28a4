"""Gapless numbers within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import written


class LocalRanks:
    """Counts the rows of each group that one task has seen so far."""

    def __init__(self) -> None:
        self.seen: dict[int, int] = {}

    def take(self, groups: np.ndarray) -> np.ndarray:
        values, inverse, counts = np.unique(groups, return_inverse=True, return_counts=True)
        order = np.argsort(inverse, kind="stable")
        ranks = np.empty(len(groups), np.int64)
        ranks[order] = np.arange(len(groups)) - np.repeat(np.cumsum(counts) - counts, counts)
        before = np.array([self.seen.get(v, 0) for v in values.tolist()], np.int64)
        self.seen.update(zip(values.tolist(), (before + counts).tolist()))
        return ranks + before[inverse]


def add_local_ranks(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.RecordBatch]:
    """Append the task's number and each row's rank among the task's rows of its group."""
    part, ranks = TaskContext.get().partitionId(), LocalRanks()
    for batch in batches:
        at = ranks.take(batch.column(group).to_numpy(zero_copy_only=False))
        yield (batch.append_column("_part", pa.array(np.full(len(at), part, np.int32)))
               .append_column("_at", pa.array(at)))


def finish_numbers(rows: DataFrame, group: str, into: str) -> DataFrame:
    """From written rows with ``_part`` and ``_at`` to numbers from 0 in each group.

    Only one count per task and group is shuffled and summed up.
    """
    before = (Window.partitionBy(group).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    return (rows.join(starts, [group, "_part"]).withColumn(into, F.col("_start") + F.col("_at"))
            .drop("_part", "_at", "_start"))


def number_rows(rows: DataFrame, group: str, into: str, name: str) -> DataFrame:
    """Add ``into``: 0, 1, 2, ... within each value of the non-NULL integer column ``group``."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, _part int, _at long"
    return finish_numbers(written(
        rows.mapInArrow(lambda batches: add_local_ranks(batches, group), schema), name), group, into)
