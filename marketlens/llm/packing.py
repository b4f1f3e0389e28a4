"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths decides the layout, so planning does not
grow with the corpus.  Patterns of two or three lengths that fill a sequence
exactly are fitted to the histogram by non-negative least squares, rounded,
and taken as often as the histogram allows; best-fit decreasing packs the
rest.  Pieces then find their place by length and number within the length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.numbering import LocalRanks, finish_numbers
from marketlens.llm.texts import read, text_bytes, written

TOKENIZER_FILE = "word_bpe_49k.json"
MARKS = b".,;:!?#*$%&|"


class WordTokens(dict):
    """Little-endian 32-bit token ids of single words, encoded once per process.

    Right for tokenizers that ignore case and never join characters across
    white space, nor letters or digits with the marks after them.  If the
    tokenizer also leaves plain words as they are until its model cuts them,
    they go straight to the model.  The memory is bounded: beyond ``most``
    words it starts over.
    """

    def __init__(self, path: str, most: int = 700_000) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        normalizer, splitter, self.model = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self.tokenizer.model
        sample = "abcdefghijklmnopqrstuvwxyz"
        self.plain = ((not normalizer or normalizer.normalize_str(sample) == sample)
                      and (not splitter or splitter.pre_tokenize_str(sample) == [(sample, (0, len(sample)))])
                      and not any(t.content.isalpha() for t in self.tokenizer.get_added_tokens_decoder().values()))

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        if b"<|" in word:  # perhaps a special token
            out = self.of(word)
        elif len(stem) < len(word) and stem[-1:].isalnum():
            out = self[stem] + self[word[len(stem):]]
        elif (lower := word.lower()) != word:
            out = self[lower]
        else:
            out = self.of(word)
        if len(self) >= self.most:
            self.clear()
        self[word] = out
        return out

    def of(self, word: bytes) -> bytes:
        if self.plain and word.isalpha() and word.islower():
            ids = [token.id for token in self.model.tokenize(word.decode())]
        else:
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


word_tokens = cache(WordTokens)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end: int,
            schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    tokens, ranks = word_tokens(tokenizer), LocalRanks()
    part, end_id = TaskContext.get().partitionId(), np.array([end], "<u4").tobytes()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            ids = tokens.encode(text) + end_id
            for piece, at in enumerate(range(0, len(ids), 4 * length)):
                some = ids[at:at + 4 * length]
                rows.append((doc_id, piece, at // 4, len(some) // 4, zlib.crc32(some)))
        if rows:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
            columns += [pa.array([part] * len(rows), pa.int32()),
                        pa.array(ranks.take(columns[3].to_numpy()))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


def patterns(histogram: np.ndarray, most: int = 12_000) -> np.ndarray:
    """Rows of three lengths (0: none) that add up to a full sequence and occur."""
    full = len(histogram) - 1
    have = np.flatnonzero(histogram[:full])
    pairs = have[(histogram[full - have] > 0) & (2 * have >= full)]
    out = [np.stack([pairs, full - pairs, np.zeros_like(pairs)], 1)]
    for first in have[3 * have >= full]:
        second = have[(have <= first) & (2 * have >= full - first) & (have < full - first)]
        second = second[histogram[full - first - second] > 0]
        keep = second[np.linspace(0, len(second) - 1, min(len(second), 3)).astype(int)]
        out.append(np.stack([np.full_like(keep, first), keep, full - first - keep], 1))
    return np.concatenate(out)[:most]


def fit_repeats(used: np.ndarray, histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: how often each pattern occurs."""
    here = used > 0
    target = np.where(here, histogram[used], 0).sum(1)
    x = np.ones(len(used))
    for _ in range(rounds):
        made = np.bincount(used.ravel(), np.repeat(x, 3), len(histogram))
        x *= target / np.maximum(np.where(here, made[used], 0).sum(1), 1e-12)
    return x


def plan_sequences(histogram: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go.

    ``histogram[n]`` counts pieces of ``n`` tokens; its last index is the
    sequence length.  Returns rows of (length, first number, first sequence,
    offset, pieces per sequence), sorted: from that number on, pieces of the
    length fill consecutive sequences.
    """
    full = len(histogram) - 1
    left, taken, plan, sequences = histogram.astype(np.int64), np.zeros(full + 1, np.int64), [], 0

    def put(length: int, count: int, sequence: int, offset: int, each: int) -> None:
        plan.append((length, taken[length], sequence, offset, each))
        taken[length] += count
        left[length] -= count

    used = patterns(histogram)
    repeats = fit_repeats(used, histogram) if len(used) else np.empty(0)
    for at in np.argsort(-repeats, kind="stable"):
        lengths = [int(n) for n in used[at] if n]
        times = min(max(1, round(float(repeats[at]))),
                    min(int(left[n]) // lengths.count(n) for n in lengths))
        if times > 0:
            offset = 0
            for n in lengths:
                put(n, times, sequences, offset, 1)
                offset += n
            sequences += times

    spaces: list[int] = []  # free tokens of open sequences, ascending
    free: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, how many)

    def give(space: int, sequence: int, count: int) -> None:
        if space and count:
            if space not in free:
                free[space] = []
                insort(spaces, space)
            free[space].append((sequence, count))

    for length in range(full, 0, -1):
        while left[length]:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                sequence, count = free[space].pop()
                if not free[space]:
                    del free[space], spaces[at]
            else:
                space, sequence = full, sequences
                count = -(-int(left[length]) // (full // length))
                sequences += count
            each = space // length
            filled = min(count, int(left[length]) // each)
            if filled:
                put(length, filled * each, sequence, full - space, each)
                give(space - each * length, sequence, filled)
                sequence, count = sequence + filled, count - filled
            if count and 0 < left[length] < each:
                some = int(left[length])
                put(length, some, sequence, full - space, some)
                give(space - some * length, sequence, 1)
                sequence, count = sequence + 1, count - 1
            give(space, sequence, count)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, *, length: int = 4096, end: int = 1,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise, cut only what exceeds ``length`` tokens, and place every piece.

    Each document's tokens are followed by the id ``end``, so a NULL or empty
    text is a piece of one token.  Returns a row per piece with its place:
    ``doc_id``, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Ids are carried
    along and may repeat or be NULL; other columns are not read.  ``tokenizer``
    is the path of a tokenizer file that every executor can open.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()), T.StructField("_part", T.IntegerType()),
        T.StructField("_at", T.LongType())])
    arrow = to_arrow_schema(schema)
    pieces = written(docs.mapInArrow(lambda b: _pieces(b, tokenizer, length, end, arrow), schema), "pieces")
    histogram = np.zeros(length + 1, np.int64)
    for n, count in pieces.groupBy("length").count().collect():
        histogram[n] = count
    plan = plan_sequences(histogram)
    starts = plan[:, 0] << 50 | plan[:, 1]

    @F.arrow_udf(T.StructType([T.StructField("sequence_id", T.LongType()),
                               T.StructField("offset", T.LongType())]))
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        n, number = lengths.to_numpy(), numbers.to_numpy()
        row = plan[np.searchsorted(starts, n << 50 | number, side="right") - 1]
        at = number - row[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 2] + at // row[:, 4]), pa.array(row[:, 3] + at % row[:, 4] * n)],
            ["sequence_id", "offset"])

    return (finish_numbers(pieces, "length", "_number").withColumn("_place", place("length", "_number"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "_place.*"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, by the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(read(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
