"""Remove passages that an earlier document already has.

A window of 13 consecutive words is repeated when its words also stand in a
document with a smaller id.  Most windows occur once, so a count-min sketch
goes first: tasks hash their windows to cells, merged counts per cell never
underestimate a window, and every window in a cell with one entry is out.  A
second row of cells counts only what passed the first.  What is left is
grouped exactly by window hash, so nothing repeated is lost.  The sketch also
tells which windows may be very common; the few that are get looked up where
the text is, the others meet in one shuffle.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import read, text_bytes
from marketlens.llm.word_hashes import hash_words, text_runs

ROWS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))  # a hash factor per sketch row
BLOCK_BITS = 16


def cells(windows: np.ndarray, row: int, bits: int) -> np.ndarray:
    return windows * ROWS[row] >> np.uint64(64 - bits)


def passing(windows: np.ndarray, sketch: list, bits: int) -> np.ndarray:
    """Mask of the windows that every finished sketch row estimates as repeated."""
    keep = np.ones(len(windows), bool)
    for row, repeated in enumerate(part.value for part in sketch):
        at = cells(windows, row, bits)
        keep &= (repeated[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return keep


def _count(batches: Iterator[pa.RecordBatch], words: int, sketch, bits: int) -> Iterator[pa.RecordBatch]:
    """The task's part of the next sketch row: cells of its windows, by block of cells."""
    for batch in batches:
        found = []
        for _, hashes, bounds in hash_words(batch.column(0)):
            windows = text_runs(hashes, bounds, words)[0]
            found.append(cells(windows[passing(windows, sketch, bits)], len(sketch), bits).astype(np.uint32))
        used = np.sort(np.concatenate(found)) if found else np.empty(0, np.uint32)
        if len(used):
            blocks, starts = np.unique(used >> BLOCK_BITS, return_index=True)
            ends = np.append(starts, len(used)).astype(np.int64) * 2
            data = pa.py_buffer((used & 0xFFFF).astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks.astype(np.int32)),
                 pa.Array.from_buffers(pa.large_binary(), len(blocks), [None, pa.py_buffer(ends), data])
                 .cast(pa.binary())], ["block", "cells"])


def _merge(batches: Iterator[pa.RecordBatch], common: int) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each block, which follow each other.

    Returns one bit per cell counted twice or more, and the cells counted ``common`` times.
    """
    last, counts = None, None

    def bits() -> pa.RecordBatch:
        often = np.flatnonzero(counts >= common).astype("<u2")
        return pa.RecordBatch.from_arrays(
            [pa.array([last], pa.int32()), pa.array([np.packbits(counts > 1, bitorder="little").tobytes()]),
             pa.array([often.tobytes()])], ["block", "bits", "often"])

    for batch in batches:
        for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            if block != last:
                if last is not None:
                    yield bits()
                last, counts = block, np.zeros(1 << BLOCK_BITS, np.int64)
            counts += np.bincount(np.frombuffer(part.as_buffer(), "<u2"), minlength=1 << BLOCK_BITS)
    if last is not None:
        yield bits()


def sketch_bits(text_bytes_total: int, most_bits: int) -> int:
    """Two cells or more for every three bytes of text, about four for a window."""
    return min(most_bits, max(BLOCK_BITS, int(text_bytes_total * 2 // 3).bit_length()))


def repeated_sketch(texts: DataFrame, words: int, most_bits: int, most_common: int):
    """The merged sketch's rows and the sorted common cells, all broadcast, bits of a cell's index, and
    how often a cell is counted to be common.

    A cell is common with more than one ``most_common``-th of all windows (and
    1000 at least), so there are never more than ``most_common`` of them.
    """
    context = texts.sparkSession.sparkContext
    total = texts.agg(F.sum(F.octet_length("_t"))).first()[0] or 0
    bits = sketch_bits(total, most_bits)
    common = max(1000, total // 2 // most_common)  # a window starts with a word: two bytes or more
    sketch, often = [], []
    for row in range(len(ROWS)):
        repeated = np.zeros(1 << bits - 3, np.uint8)
        size = 1 << BLOCK_BITS - 3
        merged = (texts.select("_t").mapInArrow(lambda b, s=sketch: _count(b, words, s, bits), "block int, cells binary")
                  .repartition("block").sortWithinPartitions("block")
                  .mapInArrow(lambda b: _merge(b, common), "block int, bits binary, often binary"))
        for batch in merged.toArrow().to_batches():
            for block, part, cell in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                repeated[block * size:(block + 1) * size] = np.frombuffer(part.as_buffer(), np.uint8)
                if row == 0:
                    often.append(np.frombuffer(cell.as_buffer(), "<u2").astype(np.uint64) + np.uint64(block << BLOCK_BITS))
        sketch = [*sketch, context.broadcast(repeated)]
    return sketch, context.broadcast(np.sort(np.concatenate(often or [np.empty(0, np.uint64)]))), bits, common


def _occurrences(batches: Iterator[pa.RecordBatch], words: int, sketch, bits: int,
                 wanted: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Windows that are estimated as repeated and ``wanted``."""
    for batch in batches:
        doc, tie = batch.column("_id").to_numpy(), batch.column("_tie").to_numpy()
        for first, hashes, bounds in hash_words(batch.column("_t")):
            windows, at, row = text_runs(hashes, bounds, words)
            keep = passing(windows, sketch, bits)
            keep &= wanted(windows)
            at, row = at[keep], row[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows[keep].view(np.int64)), pa.array(doc[first + row]), pa.array(tie[first + row]),
                 pa.array((at - bounds[row]).astype(np.int32))], ["window", "_id", "_tie", "at"])


def look_up(windows: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which windows are in a sorted table, and their smallest ids there."""
    known, ids = table
    if not len(known):
        return np.zeros(len(windows), bool), np.zeros(len(windows), np.int64)
    at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
    return known[at] == windows, ids[at]


def remove_words(text: bytes, starts: np.ndarray, length: int) -> tuple[int, list[bytes]]:
    """Number of words, and those that no window from ``starts`` covers."""
    words = text.split()
    if not len(starts):
        return len(words), words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def remove_repeated(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 13,
                    most_bits: int = 28, most_common: int = 100_000,
                    keep_text: bool = False) -> DataFrame:
    """Drop every word covered by a repeated window; one row per document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and, with
    ``keep_text``, the words left as ``text``.  Windows are judged on the
    input.  Ids are integers; a NULL id counts as larger than all others, and
    rows of one id never repeat each other.  NULL and short texts lose nothing.

    The sketch has at most ``2**most_bits`` cells a row (32 MB as broadcast for
    28).  It is right at any size: beyond about half as many windows as cells
    it lets more of them through to the exact grouping.  Windows are compared
    by 64-bit hashes.  At most ``most_common`` are so frequent that a shuffle
    would gather them in few tasks; their smallest ids are broadcast instead.
    """
    docs = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_t"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1)).alias("_id"), F.hash(text).alias("_tie"))
    sketch, often, bits, common = repeated_sketch(docs, words, most_bits, most_common)

    def occurrences(wanted: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        return docs.select("_t", "_id", "_tie").mapInArrow(
            lambda b: _occurrences(b, words, sketch, bits, wanted), "window long, _id long, _tie int, at int")

    counted = (occurrences(lambda w: np.isin(cells(w, 0, bits), often.value))
               .groupBy("window").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") >= common).select("window", "_first").toPandas())
    windows = counted["window"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(windows)
    table = docs.sparkSession.sparkContext.broadcast((windows[order], counted["_first"].to_numpy(np.int64)[order]))
    covered = (occurrences(lambda w: ~look_up(w, table.value)[0])
               .withColumn("_first", F.min("_id").over(Window.partitionBy("window"))).where("_id > _first")
               .groupBy("_id", "_tie").agg(F.collect_set("at").alias("_starts")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [zlib.decompress(t) for t in batch.column("_packed").to_pylist()]
            starts = [np.asarray(s.values if s.is_valid else [], np.int64) for s in batch.column("_starts")]
            ids = batch.column("_id").to_numpy()
            for first, hashes, bounds in hash_words(pa.array(texts, pa.large_binary())) if len(table.value[0]) else ():
                found, at, row = text_runs(hashes, bounds, words)
                known, earliest = look_up(found, table.value)
                hit = np.flatnonzero(known & (earliest < ids[first + row]))
                edges = np.searchsorted(row[hit], np.arange(len(bounds)))
                for i in np.flatnonzero(np.diff(edges)):
                    more = at[hit[edges[i]:edges[i + 1]]] - bounds[i]
                    starts[first + i] = np.concatenate([starts[first + i], more])
            rows = []
            for content, covers in zip(texts, starts):
                n, kept = remove_words(content, covers, words)
                left = b" ".join(kept)
                rows.append((n, n - len(kept), hashlib.sha256(left).hexdigest(),
                             left.decode("utf-8", "replace") if keep_text else None))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string())))],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:  # a third less to shuffle than by Spark's own compression
        return pa.array([zlib.compress(t, 1) for t in text_bytes(texts)], pa.binary())

    done = (docs.select("doc_id", "_id", "_tie", pack("_t").alias("_packed")).join(covered, ["_id", "_tie"], "left")
            .select("doc_id", "_id", "_packed", "_starts")
            .mapInArrow(finish, f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string, text string"))
    return done if keep_text else done.drop("text")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return remove_repeated(read(spark, data_dir, "documents"))
