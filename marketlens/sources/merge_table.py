"""Parquet tables that keep the latest version of every key, fed in numbered batches.

Each batch is a partition of its own, written with Spark's dynamic partition
overwrite: a batch that is replayed after a failure replaces what its first try
left, and never touches another batch.  Reading takes the greatest version per
key by an aggregate, so late versions never win.  Batch numbers belong to the
table: a stream that feeds it keeps its checkpoint as long as the table lives,
and one writer works at a time.  A table of very many batches reads faster once its current rows are
written as batch 0 of a new one.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.relational import latest_per_key

BATCH = "_batch"


def stream_table(spark: SparkSession, data_dir: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a file stream with its schema.

    The table may be a folder or one file; a stream source takes both through
    a pattern.  A micro-batch takes all new files unless a number is given.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(data_dir, f"{name}.parque[t]"))


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` as batch ``batch_id``, in place of an earlier try of the same batch."""
    (rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of all batches with their ``_batch``; no rows if none was written yet."""
    whole = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    spark.createDataFrame([], whole).write.mode("ignore").partitionBy(BATCH).parquet(path)
    return spark.read.schema(whole).parquet(path)


def merge_into(changes: DataFrame, path: str, batch_id: int, keys: Sequence[str], order: Sequence[str]) -> None:
    """Add a batch of versions to the table at ``path``; only the greatest per key is stored.

    ``order`` names the version columns compared first (NULL lowest); the
    remaining columns break ties, so the result never depends on row order.
    The cost follows the size of the changes, not of the table.
    """
    write_batch(latest_per_key(changes, keys, order), path, batch_id)


def read_merged(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                order: Sequence[str]) -> DataFrame:
    """The current row of every key; ``order`` may name ``_batch`` to let later batches win."""
    rows = read_batches(spark, path, schema)
    if BATCH not in order:
        rows = rows.drop(BATCH)
    return latest_per_key(rows, keys, order).select(*schema.names)
