"""Similarity join of documents on word shingles with a MinHash LSH forest.

Texts whose sets of five-word shingles have a Jaccard similarity of at least
0.8 are linked.  Every text has one MinHash signature per tree; texts that
share a prefix of it meet in the tree's trie.  Prefixes are shortened from the
full signature until the expected recall at the threshold is reached.  Texts
that meet, directly or through others, are then compared exactly, in blocks:
each block pair returns one row per text, never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.texts import read, written
from marketlens.llm.word_hashes import hash_words, mix, text_runs

TREES, DEEPEST = 24, 8


def prefix_length(similarity: float, recall: float, trees: int = TREES, deepest: int = DEEPEST) -> int:
    """The longest prefix at which a pair of that similarity meets with chance ``recall``."""
    length = deepest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, shingle hashes, bounds); a shorter text is one shingle of all its words."""
    for first, hashes, bounds in hash_words(texts):
        runs, _, row = text_runs(hashes, bounds, words)
        lengths = np.diff(bounds)
        short = np.flatnonzero((lengths > 0) & (lengths < words))
        if len(short):
            whole = np.array([mix(np.array([hash(tuple(hashes[bounds[i]:bounds[i + 1]].tolist()))
                                            & (2**64 - 1)], np.uint64))[0] for i in short], np.uint64)
            order = np.argsort(np.concatenate([row, short]), kind="stable")
            runs, row = np.concatenate([runs, whole])[order], np.concatenate([row, short])[order]
        yield first, runs, np.searchsorted(row, np.arange(len(bounds)))


def forest_keys(shingles: np.ndarray, bounds: np.ndarray, prefix: int, trees: int = TREES) -> np.ndarray:
    """One key per tree (row) and text with shingles (column): its signature's prefix there."""
    factors = np.random.Generator(np.random.PCG64(11)).integers(0, 2**32, (trees, DEEPEST), np.uint32) | np.uint32(1)
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    starts = bounds[:-1][np.diff(bounds) > 0]
    keys = np.zeros((trees, len(starts)), np.uint64)
    for tree in range(trees):
        key = np.full(len(starts), tree + 1, np.uint64)
        for factor in factors[tree, :prefix]:
            hashed = low * factor
            hashed ^= hashed >> np.uint32(15)
            hashed += high
            hashed *= factor
            key = mix(key * np.uint64(31) + np.minimum.reduceat(hashed, starts))
        keys[tree] = key
    return keys


def _forest(batches: Iterator[pa.RecordBatch], words: int, prefix: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, shingles, bounds in shingle_sets(batch.column("_t"), words):
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            part = batch.slice(first, len(sizes)).drop_columns("_t")
            keys = forest_keys(shingles, bounds, prefix) if len(full) else np.empty((TREES, 0), np.uint64)
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, TREES, 0))]).astype(np.int32)
            yield (part.append_column("_size", pa.array(sizes.astype(np.int64)))
                   .append_column("_keys", pa.ListArray.from_arrays(
                       pa.array(ends), pa.array(keys.T.ravel().view(np.int64)))))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, by products of 0/1 matrices in strips."""
    n = len(sets)
    shared = np.zeros((n, n), np.float32)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    common = np.bincount(column, minlength=len(values)) > 1
    number = np.cumsum(common) - 1
    row, column = row[common[column]], number[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    strip = max(256, (4 << 20) // n)
    for start in range(0, int(common.sum()), strip):
        some = slice(*np.searchsorted(column, [start, start + strip]))
        matrix = np.zeros((n, strip), np.float32)
        matrix[row[some], column[some] - start] = 1
        shared += matrix @ matrix.T
    return shared


def compare_block(texts: pa.Array, side: np.ndarray, words: int, similarity: float) -> np.ndarray:
    """Which texts of a block pair are linked; with two sides, only links across count."""
    sets: list[np.ndarray] = []
    for _, shingles, bounds in shingle_sets(texts, words):
        sets += [np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]
    size = np.array([len(s) for s in sets], np.float32)
    shared = shared_counts(sets)
    linked = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if side.any() and not side.all():
        linked &= side[:, None] != side[None, :]
    return linked


def _verify(batches: Iterator[pa.RecordBatch], words: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each run of equal (root, first, second block)."""

    def finish(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        text, node, copies = (table.column(c).combine_chunks() for c in ("_t", "node", "copies"))
        side = table.column("_block").to_numpy() != table.column("_i").to_numpy()
        linked = compare_block(text, side, words, similarity)
        node, copies = node.to_numpy(), copies.to_numpy()
        least = node.copy()
        while True:  # smallest linked text, directly or through others of the block
            lower = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(1))
            if (lower == least).all():
                break
            least = lower
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(least), pa.array(linked.sum(1)),
                                           pa.array(linked @ copies)], ["node", "least", "texts", "links"])

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("root", "_i", "_j")], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and tuple(keys[a]) != last:
                yield finish(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(keys[a])
    if held:
        yield finish(held)


def near_copy_classes(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                      similarity: float = 0.8, recall: float = 0.9999, block: int = 512) -> DataFrame:
    """Class and number of links of every document; one row per document.

    ``class_id`` is the smallest id among the documents connected by links,
    ``n_links`` the number of other documents linked to this one (copies
    included), ``n_linked_texts`` that of other texts.  ``text_hash`` tells
    equal texts from others of their class, ``class_hash`` names the class.  A text without words, or a
    NULL, links to nothing and is a class of its own.  Ids may repeat or be
    NULL; other columns are not read.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_t"), F.xxhash64(text).alias("text_hash"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    prefix = prefix_length(similarity, recall)
    rows = written(docs.mapInArrow(
        lambda b: _forest(b, words, prefix),
        f"doc_id {id_type}, text_hash long, _size long, _keys array<long>"), "forest")
    texts = written(rows.where("_size > 0").groupBy("text_hash").agg(
        F.count(F.lit(1)).alias("copies"), F.first("_size").alias("_size"), F.first("_keys").alias("_keys")), "forest-texts")
    met = texts.select("text_hash", F.explode("_keys").alias("_key"))
    nodes = met.groupBy("_key").agg(F.min("text_hash").alias("_least"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    regions = connected_components(met.join(nodes, "_key").where("text_hash <> _least")
                                   .select("text_hash", "_least").distinct())
    members = (regions.union(regions.select("root", "root").distinct())
               .join(texts.select(F.col("text_hash").alias("node"), "copies", "_size"), "node"))
    blocks = members.groupBy("root").agg(F.ceil(F.sum(1 + F.col("_size") / 4000) / block).cast("int").alias("_blocks"))
    placed = (members.join(blocks, "root")
              .withColumn("_block", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
              .withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
              .select("node", "root", "copies", "_block", F.least("_block", "_other").alias("_i"),
                      F.greatest("_block", "_other").alias("_j")))
    wanted = members.select(F.col("node").alias("text_hash"))
    candidates = docs.select("text_hash", "_t").join(wanted, "text_hash", "left_semi").dropDuplicates(["text_hash"])
    links = written(
        candidates.join(placed, F.col("text_hash") == F.col("node"))
        .select("root", "_i", "_j", "_block", "node", "copies", "_t").repartition("root", "_i", "_j")
        .sortWithinPartitions("root", "_i", "_j")
        .mapInArrow(lambda b: _verify(b, words, similarity), "node long, least long, texts long, links long"), "links")
    classes = connected_components(links.where("node <> least").select("node", "least"))
    counts = links.groupBy("node").agg(F.sum("texts").alias("_texts"), F.sum("links").alias("_links"))
    known = (texts.select(F.col("text_hash").alias("node"), "copies").join(counts, "node", "left")
             .join(classes, "node", "left")
             .select(F.col("node").alias("text_hash"), F.coalesce("root", "node").alias("_class"),
                     F.coalesce("_texts", F.lit(0)).alias("n_linked_texts"),
                     (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    named = rows.where("_size > 0").select("doc_id", "text_hash").join(known, "text_hash")
    least = named.groupBy("_class").agg(F.min("doc_id").alias("class_id"))
    return (named.join(least, "_class")
            .select("doc_id", "class_id", "n_links", "n_linked_texts", "text_hash", F.col("_class").alias("class_hash"))
            .unionByName(rows.where("_size = 0").select(
                "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
                F.lit(0).cast("long").alias("n_linked_texts"), "text_hash", F.lit(None).cast("long").alias("class_hash"))))


def drop_near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep one row of each near-copy class, the one with the smallest id.

    Rows without words stay, but a repeated row stays once.  All columns are
    kept; ``options`` go to ``near_copy_classes``.
    """
    classes = near_copy_classes(docs, doc_id=doc_id, text=text, **options)
    kept = (classes.where("class_hash IS NOT NULL").groupBy("class_hash")
            .agg(F.min(F.struct("doc_id", "text_hash")).alias("_k")).select("_k.*")
            .union(classes.where("class_hash IS NULL").select("doc_id", "text_hash")))
    kept = kept.toDF("_kept_id", "_kept_hash")
    return (docs.withColumn("_hash", F.xxhash64(text))
            .join(kept, (F.col("_hash") == F.col("_kept_hash")) & F.col(doc_id).eqNullSafe(F.col("_kept_id")), "left_semi")
            .dropDuplicates(["_hash", doc_id]).drop("_hash"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy class and links of all documents."""
    return near_copy_classes(read(spark, data_dir, "documents"))
