"""Shards of near-equal bytes by sampled splitters.

Records are ordered by a key that keeps equal texts together.  A sample drawn
in proportion to size gives splitters at its quantiles, which cut the key
space into many small ranges.  Ranges that turn out overfull are sampled again
and subdivided; then whole ranges are dealt to the shards, largest first.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.numbering import number_rows
from marketlens.llm.texts import read, written

ROW_BITS = 24


def text_key(text: Column, row: Column) -> Column:
    """A hash of the text in the upper bits, one of the row below: copies lie side by side.

    A text whose copies outweigh a whole shard can still be cut between rows.
    """
    upper = F.shiftleft(F.shiftright(F.xxhash64(text), ROW_BITS), ROW_BITS)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(row), 64 - ROW_BITS))


def sample_splitters(rows: DataFrame, ranges: int, per_range: int, hot: np.ndarray,
                     seed: int) -> np.ndarray:
    """About ``ranges`` - 1 quantiles of the keys, weighted by size.

    A row is drawn with probability ``ranges * per_range * size / total`` (at
    most 1), so the driver gets that many rows on average, whatever the input.
    A splitter falls between two texts, or within one of the ``hot`` ones.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    if ranges < 2 or not total:
        return np.empty(0, np.int64)
    step = total / (ranges * per_range)
    chance = F.shiftrightunsigned(F.xxhash64("_row", F.lit(seed)), 11) / float(2**53)
    drawn = rows.where(chance * step < F.col("size")).select("_key", "size").toPandas().sort_values("_key")
    keys = drawn["_key"].to_numpy()
    if not len(keys):
        return np.empty(0, np.int64)
    weight = np.cumsum(np.maximum(drawn["size"].to_numpy(float), step))
    picked = keys[np.searchsorted(weight, weight[-1] * np.arange(1, ranges) / ranges)]
    return np.unique(np.where(np.isin(picked >> ROW_BITS, hot), picked, picked >> ROW_BITS << ROW_BITS))


def range_of(splitters: np.ndarray) -> Column:
    @F.arrow_udf(T.IntegerType())
    def find(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(), side="right"), pa.int32())

    return find("_key")


def deal(sizes: dict[int, int], shards: int) -> np.ndarray:
    """Shard of each range: the largest range left goes to the emptiest shard."""
    shard = np.zeros(max(sizes, default=0) + 1, np.int32)
    heap = [(0, s) for s in range(shards)]
    for number, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        filled, s = heapq.heappop(heap)
        shard[number] = s
        heapq.heappush(heap, (filled + size, s))
    return shard


def shard_by_bytes(docs: DataFrame, shards: int, *, doc_id: str = "doc_id", text: str = "text",
                   overhead: int = 16, ranges_per_shard: int = 64, per_range: int = 16,
                   fullest: float = 0.25) -> DataFrame:
    """Deal documents to ``shards`` shards of near-equal bytes; one row per document.

    A document weighs its UTF-8 bytes plus ``overhead``; a NULL text is empty
    (checksum 0).  Equal texts share a shard unless they outweigh a whole one.
    Ranges of several texts are subdivided until they fill at most the part
    ``fullest`` of a shard.  ``slot`` numbers each shard's documents from 0.  Ids are carried
    along and may repeat or be NULL; other columns are not read.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = written(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(content) + overhead).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), F.xxhash64(content).alias("_text"))
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_key", text_key(F.col("_text"), F.col("_row"))).drop("_text"), "shard-keys")
    ranges = shards * ranges_per_shard
    shard_size = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    text_of = F.shiftright("_key", ROW_BITS)
    hot = (rows.groupBy(text_of.alias("_text")).agg(F.sum("size").alias("_size"))
           .where(F.col("_size") > shard_size).toPandas()["_text"].to_numpy(np.int64))  # fewer than there are shards
    splitters = sample_splitters(rows, ranges, per_range, hot, 0)
    for again in range(1, 5):
        sizes = rows.groupBy(range_of(splitters).alias("_range")).agg(
            F.sum("size"), F.count(F.lit(1)), F.min(text_of), F.max(text_of)).collect()
        overfull = {r: size for r, size, n, first, last in sizes
                    if size > fullest * shard_size and n > 1 and (first != last or first in hot)}
        if not overfull or again == 4:
            break
        inside = rows.where(range_of(splitters).isin(list(overfull)))
        finer = sample_splitters(inside, int(4 * sum(overfull.values()) / (fullest * shard_size)) + 2, per_range, hot, again)
        splitters = np.union1d(splitters, finer)
    shard_of = deal({r: size for r, size, *_ in sizes}, shards)

    @F.arrow_udf(T.IntegerType())
    def shard(keys: pa.Array) -> pa.Array:
        return pa.array(shard_of[np.searchsorted(splitters, keys.to_numpy(), side="right")], pa.int32())

    dealt = rows.select("doc_id", "size", "text_crc32", shard("_key").alias("shard"))
    return number_rows(dealt, "shard", "slot", "shard-slots")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return shard_by_bytes(read(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
