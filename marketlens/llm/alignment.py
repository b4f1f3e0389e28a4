"""Align the tokens of two tokenizers on the same texts.

Both token lists of a text end at certain byte offsets.  Offsets where both end
cut the lists into groups that cover the same bytes, and inside a group every
pair of tokens whose bytes overlap is linked.  How many documents link a pair
is counted over all of them.  The pairs that most documents have are looked up
where the documents are; only the others are spread over the cluster.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.texts import read, send_few_texts, written

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level BPE cuts a text before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
           "pairs array<long>, times array<long>")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Byte-level BPE from a vocabulary file whose ids follow the order of the merges."""

    def __init__(self, path: str) -> None:
        import tiktoken
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, special = byte_letters(), {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, word)): i
                 for word, i in content["model"]["vocab"].items() if word not in special}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text with a space before it."""
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A sentence-piece model; it puts the space before the text itself."""

    def __init__(self, path: str) -> None:
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.token_bytes = [bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                            for i, piece in enumerate(map(self.model.id_to_piece, range(len(self.model))))]
        self.ends_at_spaces = not any(b" " in token.lstrip(b" ") for token in self.token_bytes)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def cut_groups(a_sizes: list[int], b_sizes: list[int]) -> tuple[list[int], list[int]]:
    """Where the groups end in both lists."""
    a_ends = dict(zip(accumulate(a_sizes), count(1)))
    b_ends = dict(zip(accumulate(b_sizes), count(1)))
    common = sorted(a_ends.keys() & b_ends.keys())
    return [a_ends[end] for end in common], [b_ends[end] for end in common]


def group_links(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> list[tuple[int, int]]:
    """Tokens of one group whose bytes overlap."""
    out, i, j = [], 0, 0
    a_end, b_end, last = a_sizes[0], b_sizes[0], len(a) + len(b) - 1
    for _ in range(last):
        out.append((a[i], b[j]))
        if a_end < b_end:
            i += 1
            a_end += a_sizes[i]
        elif len(out) < last:
            j += 1
            b_end += b_sizes[j]
    return out


class Aligner:
    """Aligns every word once, and texts from their words.

    No token of either kind goes on past a single space between two words, so
    texts are cut there.  The memory is bounded: of the words read before the
    last ``most`` new ones, only those that came up again are still known.
    """

    WORDS = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, a_path: str, b_path: str, most: int = 250_000) -> None:
        self.a, self.b, self.most = BytePairs(a_path), Pieces(b_path), most
        self.known: dict[str, tuple[int, int, int, str, bytes] | None] = {}
        self.before = dict(self.known)

    def align_word(self, word: str, a: list[int], b: list[int]) -> tuple[int, int, int, str, bytes] | None:
        """Numbers of tokens and groups, groups as text, and links; None unless both lists spell the word."""
        a_bytes, b_bytes = [self.a.token_bytes[x] for x in a], [self.b.token_bytes[x] for x in b]
        if not b" " + word.encode("utf-8", "replace") == b"".join(a_bytes) == b"".join(b_bytes):
            return None
        a_sizes, b_sizes = list(map(len, a_bytes)), list(map(len, b_bytes))
        groups, links = [], []
        i = k = 0
        for j, l in zip(*cut_groups(a_sizes, b_sizes)):
            if j - i == 1 == l - k:
                groups.append(f"{a[i]}|{b[k]}")
                links.append(a[i] << 32 | b[k])
            else:
                groups.append(f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:l]))}")
                links += [x << 32 | y for x, y in group_links(a[i:j], b[k:l], a_sizes[i:j], b_sizes[k:l])]
            i, k = j, l
        return len(a), len(b), len(groups), ";".join(groups), array("q", links).tobytes()

    def learn(self, words: set[str]) -> None:
        if len(self.known) > self.most:
            self.known, self.before = {}, self.known
        words -= self.known.keys()
        again = words & self.before.keys()
        self.known.update({word: self.before[word] for word in again})
        new = list(words - again)
        self.known.update(zip(new, map(self.align_word, new, self.a.encode(new), self.b.encode(new))))

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """The same for each text, with links as numbers (A id in the upper half); zeros for one without tokens."""
        cut = [(self.WORDS.split(text) if self.b.ends_at_spaces else [text]) if text else [] for text in texts]
        self.learn(set().union(*cut))
        for words in cut:
            parts = list(map(self.known.__getitem__, words))
            if not parts or None in parts:
                yield 0, 0, 0, "", np.empty(0, np.int64)
                continue
            n_a, n_b, n_groups, groups, links = zip(*parts)
            yield sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


aligners = cache(Aligner)


def lists(of: np.ndarray, values: np.ndarray, rows: int) -> pa.ListArray:
    """One list per row from values sorted by row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(rows + 1)).astype(np.int32)), pa.array(values))


def _align(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str, keep_groups: bool,
           rows: int = 200) -> Iterator[pa.RecordBatch]:
    aligner = aligners(a_path, b_path)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            some = batch.slice(start, rows)
            texts = [t or "" for t in some.column("_t").to_pylist()]
            out, codes, times = [], [], []
            for n_a, n_b, n_groups, groups, links in aligner.align(texts):
                code, often = np.unique(links, return_counts=True)
                codes.append(code)
                times.append(often)
                out.append((n_a, n_b, n_groups, len(links), hashlib.sha256(groups.encode()).hexdigest() if n_a else "",
                            groups if keep_groups else None))
            of = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [some.column("_row"), some.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out), types)),
                 lists(of, np.concatenate(codes), len(texts)), lists(of, np.concatenate(times), len(texts))],
                ["_row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups", "pairs", "times"])


def _count_pairs(batches: Iterator[pa.RecordBatch], most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """In how many of the task's documents each pair is linked, handed on after ``most`` pairs."""
    seen, held = [], 0

    def rows() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(seen or [np.empty(0, np.int64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    for batch in batches:
        seen.append(batch.column(0).flatten().to_numpy())
        held += len(seen[-1])
        if held >= most:
            yield rows()
            seen, held = [], 0
    yield rows()


def _score(batches: Iterator[pa.RecordBatch], common) -> Iterator[pa.RecordBatch]:
    """Sums over the links of common pairs, and the other pairs as they are."""
    pairs, counts, best = common.value
    for batch in batches:
        rows, lengths = batch.num_rows, np.diff(batch.column("pairs").offsets.to_numpy())
        code, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
        of = np.repeat(np.arange(rows), lengths)
        at = np.minimum(np.searchsorted(pairs, code), max(len(pairs) - 1, 0))
        known = pairs[at] == code if len(pairs) else np.zeros(len(code), bool)
        sums = np.zeros((2, rows), np.int64)
        np.add.at(sums[0], of[known], times[known] * best[at[known]])
        np.add.at(sums[1], of[known], times[known] * counts[at[known]])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], lists(of[~known], code[~known], rows), lists(of[~known], times[~known], rows),
             pa.array(sums[0]), pa.array(sums[1])], [*batch.schema.names, "n_best", "count_sum"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Documents per linked pair, and whether no other pair of its first token has more."""
    counts = (aligned.select("pairs").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair")
              .agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 32)))
    return counts.join(counts.groupBy("a").agg(F.max("n").alias("_most")), "a").select(
        "pair", "n", (F.col("n") == F.col("_most")).alias("best"))


def most_common(counts: DataFrame, most: int) -> DataFrame:
    """The pairs above a count that at most ``most`` of them reach."""
    height = F.floor(F.log2("n") * 8)
    sizes = dict(counts.groupBy(height).count().collect())
    lowest, total = max(sizes, default=0) + 1, 0
    for step in sorted(sizes, reverse=True):
        total += sizes[step]
        if total > most:
            break
        lowest = step
    return counts.where(height >= lowest)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, *, doc_id: str = "doc_id", text: str = "text",
                 keep_groups: bool = False, most_common_pairs: int = 1_000_000) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentence-piece model (B); one row per document.

    Both read the text with a space before it.  Returns ``doc_id``, the numbers
    of tokens ``n_a`` and ``n_b``, of groups and of links; ``n_best``, the links
    whose pair no other pair of the same A token beats in documents;
    ``count_sum``, those documents summed over the links; and ``groups_sha256``,
    the hash of the groups, written as ``a1,a2|b1;a3|b2,b3`` (with
    ``keep_groups`` also as ``groups``).  A text that is NULL, empty or changed
    by a tokenizer has no tokens: zeros and an empty hash.  Ids may repeat or be
    NULL.  At most ``most_common_pairs`` pairs are broadcast; results do not
    depend on it.  Every executor needs both files under their paths.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("_t"))
    schema = f"_row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ALIGNED}"
    aligned = written(docs.mapInArrow(lambda b: _align(b, a_path, b_path, keep_groups), schema), "aligned-tokens")
    counts = written(pair_counts(aligned), "token-pairs")
    common = most_common(counts, most_common_pairs).toPandas().sort_values("pair")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "best")))
    scored = written(aligned.mapInArrow(lambda b: _score(b, shared), f"{schema}, n_best long, count_sum long"), "token-scores")
    others = (scored.select("_row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
              .join(counts, "pair").groupBy("_row")
              .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
                   F.sum(F.col("times") * F.col("n")).alias("_sum")))
    return scored.join(others, "_row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"), "groups_sha256",
        *(["groups"] if keep_groups else []))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of all documents' tokens, with the tokenizer files in the folder that ``TOKENIZER_DIR`` names."""
    send_few_texts(spark)
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read(spark, data_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER),
                        os.path.join(folder, PIECE_TOKENIZER))
