"""Shared helpers: tables of a data folder, written intermediate results, raw text bytes.

A *word* is a run of characters other than the six ASCII white-space ones
(space, tab, line feed, vertical tab, form feed, carriage return), which is
exactly how ``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlens.session import fresh_work_dir
from marketlens.sources.tables import table_path

WHITE_SPACE = b" \t\n\v\f\r"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps read finished files, so a lost executor
    never repeats the work before this point, and values that depend on the
    task that made them (row numbers) stay as they were written.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_few_texts(spark: SparkSession, rows: int = 1000) -> None:
    """From now on this session hands Python at most ``rows`` rows at once.

    Spark and the Python worker both hold a whole batch, and Spark's buffers
    double as they grow, so the usual 10,000 texts take hundreds of megabytes
    a task.  A smaller setting of the user's own stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))


def text_bytes(column: pa.Array, rows: int = 256) -> Iterator[bytes]:
    """UTF-8 bytes of every text in an Arrow column, ``rows`` at a time; NULL counts as empty."""
    for start in range(0, len(column), rows):
        for text in column.slice(start, rows).cast(pa.large_binary()).to_pylist():
            yield text or b""
