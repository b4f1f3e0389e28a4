"""Label searches continuously while log rows arrive, late rows included.

A search's label depends on the next search of its sequence, so a late row
can change the label of the row before it.  Each micro-batch therefore:

1. appends the batch's rows to the search store, which reads its source once;
2. then relabels every sequence the batch touches, from the searches stored
   for those sequences, and merges those labels into the label table by
   searchid (later batches win).

A batch replayed after a failure replaces its own partitions of both tables,
so it gives the same labels.
Stored rows are partitioned by calendar period, so a batch reads back only the
periods of the sequences it touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.plans.search import LABEL_COLUMNS, SEQUENCE_KEYS, label_searches
from marketlens.session import fresh_work_dir
from marketlens.sources.merge_table import BATCH, merge_into, read_batches, read_merged, stream_table, write_batch
from marketlens.sources.tables import SCHEMAS

DAY = "_period"
LOG_COLUMNS = SCHEMAS["search_log"].names
# The schema keeps periods text, whatever they look like.
STORED = T.StructType([*SCHEMAS["search_log"].fields, T.StructField(DAY, T.StringType())])


def period_part(period: str = "month"):
    """The calendar period of a search as a partition value ('none' for unknown parts).

    Sequences never cross a day, so a batch only needs the periods of its
    own rows, however long the stored history.  ``"day"`` gives the finest
    pruning for very large logs; ``"month"`` keeps the number of partitions
    small for moderate ones.
    """
    fields = ("year", "month", "day") if period == "day" else ("year", "month")
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in fields]
    return F.concat_ws("-", *parts)


def relabel_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str,
                  labels: str, period: str = "month") -> None:
    """Apply one batch of raw log rows to the search store and label table."""
    write_batch(batch.select(*LOG_COLUMNS).withColumn(DAY, period_part(period)), store, batch_id, [DAY])
    seq = F.struct(*[F.col(k) for k in SEQUENCE_KEYS]).alias("_seq")
    searches = read_batches(spark, store, STORED).select(*LOG_COLUMNS, DAY, BATCH, seq)
    new, earlier = searches.where(F.col(BATCH) == batch_id), searches.where(F.col(BATCH) != batch_id)
    rows = new.select(*LOG_COLUMNS)
    if not earlier.isEmpty():
        # The period prunes partitions; the struct key matches NULL key parts like any other value.
        touched = earlier.join(new.select("_seq", DAY).distinct(), ["_seq", DAY], "left_semi")
        rows = rows.unionByName(touched.select(*LOG_COLUMNS))
    merge_into(label_searches(rows), labels, batch_id, ["searchid"], [])


def start_search_label_stream(log: DataFrame, store: str, labels: str, checkpoint: str,
                              available_now: bool = True, period: str = "month"):
    """Start the labelling stream; keep ``period`` for the life of the search store."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        relabel_batch(batch.sparkSession, batch, batch_id, store, labels, period)

    writer = log.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_labels(spark: SparkSession, labels: str) -> DataFrame:
    schema = label_searches(spark.createDataFrame([], SCHEMAS["search_log"])).select(*LABEL_COLUMNS).schema
    return read_merged(spark, labels, schema, ["searchid"], [BATCH])


def search_labels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole search log into a fresh label table and read it."""
    work = fresh_work_dir(spark, "search-label-stream")
    store, labels = os.path.join(work, "searches"), os.path.join(work, "labels")
    log = stream_table(spark, data_dir, "search_log", SCHEMAS["search_log"])
    start_search_label_stream(log, store, labels, os.path.join(work, "checkpoint")
                              ).awaitTermination()
    return read_labels(spark, labels)
