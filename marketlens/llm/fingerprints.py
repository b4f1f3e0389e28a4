"""Locality-sensitive document fingerprints: a digest of byte triplets.

Every three consecutive UTF-8 bytes are hashed into one of 256 buckets.  The
digest keeps, for each bucket, which quarter of the bucket counts it falls in
(two bits), and the text length on a logarithmic scale.  Small edits move few
buckets, so digests of near copies stay close.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import read, written

BUCKETS = 256


def digest(text: bytes) -> np.ndarray:
    """Length code, then each bucket's quartile (0 to 3); all zero for under three bytes."""
    code = np.zeros(BUCKETS + 1, np.uint8)
    if len(text) < 3:
        return code
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    triplet = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
    counts = np.bincount(triplet * np.uint32(2654435761) >> np.uint32(24), minlength=BUCKETS)
    ranked = np.sort(counts)
    for quarter in (1, 2, 3):
        code[1:] += counts > ranked[quarter * BUCKETS // 4 - 1]
    code[0] = min(255, round(8 * np.log2(len(text))))
    return code


def to_text(code: np.ndarray) -> str:
    """Two hexadecimal digits of length, then four buckets in each byte."""
    q = code[1:].reshape(-1, 4)
    return (code[:1].tobytes() + (q[:, 0] << 6 | q[:, 1] << 4 | q[:, 2] << 2 | q[:, 3]).tobytes()).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, 0 from the difference that unrelated digests have on average.

    Quartiles drawn at random differ by 1.25 a bucket; lengths that differ by
    a factor of two add as much as eight buckets of one step each.
    """
    difference = np.abs(a.astype(np.int16) - b.astype(np.int16)).sum()
    return float(max(0.0, 1 - difference / (1.25 * BUCKETS)))


RESULT = ("doc_id {id}, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def _compare(text: str, code: np.ndarray, after: str, after_code: np.ndarray) -> tuple:
    """Fingerprints of a text and of its edit: the last quarter replaced by the next text's start."""
    quarter = len(text) // 4
    edited = (text[:len(text) - quarter] + after[:quarter]).encode("utf-8", "replace")
    edited_code = digest(edited)
    return (len(text), hashlib.sha256(edited).hexdigest(), to_text(code), to_text(edited_code),
            likeness(code, edited_code), likeness(code, after_code))


def _walk(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Compare each text with the next one of the task's ordered range.

    The range's first text goes out beside its own row, and the last row stays
    open: its text follows in ``open_text``, for the range after it.
    """
    part, previous, head = TaskContext.get().partitionId(), None, None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = text or ""
            code = digest(text.encode("utf-8", "replace"))
            if previous is None:
                head = text
            else:
                rows.append((previous[0], *_compare(*previous[1:], text, code), part, head, None))
                head = None
            previous = (doc_id, text, code)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    if previous is not None:
        last = (previous[0], *[None] * 6, part, head, previous[1])
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(last, schema)],
                                         schema=schema)


def fingerprint_edits(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, its edit, and their likeness; one row per document.

    The edit replaces the last quarter of the code points by the start of the
    next document in ascending id (the first one after the last; NULL ids come
    first, equal ids in the order of a hash of their text).  NULL texts are
    empty.  Only the id and text columns are read.  Texts are shuffled once,
    into ordered ranges; just one text per range is carried over its border.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    result = RESULT.format(id=docs.schema["doc_id"].dataType.simpleString())
    schema = docs.sparkSession.createDataFrame([], f"{result}, part int, head string, open_text string").schema
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)
    order = [F.col("doc_id").asc(), F.xxhash64("text").asc()]
    rows = written(docs.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(lambda batches: _walk(batches, arrow), schema), "fingerprints")

    heads = rows.where("head IS NOT NULL").select("part", F.col("head").alias("after"))
    parts = heads.select("part")
    following = parts.select("part", F.lead("part").over(Window.orderBy("part")).alias("next"))
    following = following.select("part", F.coalesce(
        "next", F.lit(parts.agg(F.min("part")).first()[0])).alias("next"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(r["doc_id"], *_compare(r["open_text"], digest(r["open_text"].encode("utf-8", "replace")),
                                            r["after"], digest(r["after"].encode("utf-8", "replace"))))
                    for r in batch.to_pylist()]
            if done:
                fields = list(arrow)[:7]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*done), fields)], schema=pa.schema(fields))

    border = (rows.where("open_text IS NOT NULL").select("doc_id", "open_text", "part")
              .join(following, "part").drop("part")
              .join(heads.withColumnRenamed("part", "next"), "next")
              .select("doc_id", "open_text", "after").mapInArrow(close, result))
    return rows.where("open_text IS NULL").drop("part", "head", "open_text").unionByName(border)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents beside those of their edits and successors."""
    return fingerprint_edits(read(spark, data_dir, "documents"))
