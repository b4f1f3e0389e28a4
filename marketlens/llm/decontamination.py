"""Find and remove documents that contain passages of a benchmark.

Every shard of the documents' text (some megabytes) is turned into a suffix
array: its word positions, sorted by the words from there on.  The suffixes of
all benchmark items are looked up in it by binary search, which gives every
place where a window of an item stands.  The documents' suffixes found that way
are then looked up among the sorted item suffixes for their longest verbatim
match.  Runs of words are compared in one step by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.texts import read, send_few_texts, written
from marketlens.llm.word_hashes import hash_words

FOUND = ("struct<n_words: long, n_hit: long, items: array<string>, "
         "longest: struct<n_words: long, start: long, item_id: string, item_start: long>, "
         "hits: array<struct<start: long, end: long>>>")
BASE = 0x9E3779B97F4A7C15

# A-Z become a-z; every other ASCII character that is no letter or digit becomes a space.
_LETTERS = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)]
                    + list(range(128, 256)), np.uint8)


def plain_words(column: pa.Array) -> pa.Array:
    """The texts with only lower-case words and spaces left; NULL is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(column), [None, offsets, pa.py_buffer(_LETTERS[data])],
                                 offset=column.offset)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


class Words:
    """Words in which runs of any length can be compared.

    ``codes`` number the words in the order used for sorting, from 1; 0 is a
    word that the benchmark lacks.  ``left`` is how far a match can reach from
    each word: up to the next such word, or to the end of its text.
    """

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, known: np.ndarray) -> None:
        n = len(hashes)
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        self.codes = np.where(known[at] == hashes, at + 1, 0) if len(known) else np.zeros(n, np.int64)
        unknown = np.append(np.flatnonzero(self.codes == 0), n)
        ends = np.minimum(np.repeat(bounds[1:], np.diff(bounds)), unknown[np.searchsorted(unknown, np.arange(n))])
        self.left = ends - np.arange(n)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, n)[:n])])
        self.down = _powers(pow(BASE, -1, 2**64), n)

    def run(self, at: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * self.down[at]

    def code(self, at: np.ndarray, ahead: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Code of the word ``ahead`` of ``at``; 0 from ``most`` words on."""
        inside = ahead < most
        return np.where(inside, self.codes[np.where(inside, at + ahead, 0)], 0)


def suffix_order(words: Words, depth: int) -> np.ndarray:
    """All positions of known words, sorted by the next ``depth`` words at least.

    The first words are packed into one number; ties are broken by the ranks
    of what follows, so each pass doubles the words compared.
    """
    codes, left, n = words.codes, words.left, len(words.codes)
    bits = max(1, int(codes.max(initial=0)).bit_length())
    size = 63 // bits
    key = np.zeros(n, np.int64)
    for ahead in range(min(size, n)):
        key <<= bits
        key[:n - ahead] |= np.where(left[:n - ahead] > ahead, codes[ahead:], 0)
    order = np.flatnonzero(codes)
    order = order[np.argsort(key[order])]
    values, at, rank = key[order], np.arange(len(order)), np.zeros(n + 1, np.int64)
    while len(at):
        new = np.concatenate([[True], values[1:] != values[:-1]])
        rank[order[at]] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] + 1
        if size >= depth:
            break
        at = at[~(new & np.append(new[1:], True)) & (left[order[at]] >= size)]
        here = order[at]
        onward = np.where(left[here] > size, rank[np.minimum(here + size, n)], 0)
        values = rank[here] * (n + 1) + onward
        by = np.argsort(values)
        order[at], values = here[by], values[by]
        size *= 2
    return order


def common_words(a: Words, at_a: np.ndarray, b: Words, at_b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Words that two suffixes have in common from their start, up to ``most``."""
    most = np.minimum(a.left[at_a], most)
    length, step = np.zeros(len(most), np.int64), 1 << int(most.max(initial=0)).bit_length()
    while step := step >> 1:
        longer = np.where(length + step <= most, length + step, 0)
        length = np.where(a.run(at_a, longer) == b.run(at_b, longer), np.maximum(longer, length), length)
    return length


def binary_search(words: Words, order: np.ndarray, query: Words, at: np.ndarray, length: np.ndarray,
                  after: bool) -> np.ndarray:
    """How many sorted suffixes come before each query; with ``after``, also those that start with it."""
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order))
    while len(some := np.flatnonzero(low < high)):
        middle = (low[some] + high[some]) // 2
        suffix, start, most = order[middle], at[some], length[some]
        same = common_words(words, suffix, query, start, most)
        before = words.code(suffix, same, words.left[suffix]) < query.code(start, same, most)
        before = np.where(same == most, after, before)
        low[some[before]], high[some[~before]] = middle[before] + 1, middle[~before]
    return low


class Benchmark:
    """Sorted suffixes of the items, and their different windows with the items that have them."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int) -> None:
        parts = list(hash_words(plain_words(texts)))
        hashes = np.concatenate([np.empty(0, np.uint64), *(h for _, h, _ in parts)])
        lengths = np.concatenate([np.empty(0, np.int64), *(np.diff(b) for _, _, b in parts)])
        self.ids, self.known, self.window = ids, np.unique(hashes), window
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        self.words = Words(hashes, self.bounds, self.known)
        self.depth = int(lengths.max(initial=0))
        self.order = suffix_order(self.words, self.depth)
        self.item = np.repeat(np.arange(len(lengths)), lengths)
        at = np.arange(len(hashes))
        whole = (lengths[self.item] < window) & (at == self.bounds[self.item])
        at = at[whole | (self.words.left >= window)]
        length = np.minimum(self.words.left[at], window)
        runs = np.stack([length.astype(np.uint64), self.words.run(at, length)], 1)
        _, first, of = np.unique(runs, axis=0, return_index=True, return_inverse=True)
        self.at, self.length = at[first], length[first]
        by = np.argsort(of.reshape(-1), kind="stable")
        self.items = self.item[at[by]]
        self.item_bounds = np.searchsorted(of.reshape(-1)[by], np.arange(len(first) + 1))

    def items_of(self, windows: np.ndarray) -> set[str]:
        return {self.ids[i] for w in windows for i in np.unique(self.items[self.item_bounds[w]:self.item_bounds[w + 1]])}

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
        """Places in a shard where windows stand: position, window and length, sorted by position."""
        words = Words(hashes, bounds, self.known)
        order = suffix_order(words, self.depth)
        low, high = (binary_search(words, order, self.words, self.at, self.length, after) for after in (False, True))
        counts = high - low
        window = np.repeat(np.arange(len(counts)), counts)
        places = order[np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts - low, counts)]
        by = np.argsort(places, kind="stable")
        return places[by], window[by], self.length[window[by]], words

    def longest(self, words: Words, places: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest verbatim match from each place of a window, and where it starts among the items' words."""
        most = words.left[places]
        after = binary_search(self.words, self.order, words, places, most, False)
        sides = [self.order[np.clip(after - back, 0, len(self.order) - 1)] for back in (1, 0)]
        lengths = [common_words(self.words, side, words, places, most) for side in sides]
        length, start = np.maximum(*lengths), np.where(lengths[1] > lengths[0], sides[1], sides[0])
        short = length < self.window  # only a whole short item stands here
        return np.where(short, self.length[window], length), np.where(short, self.at[window], start)


def covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Union of spans as rows of start and end, in order."""
    by = np.argsort(starts, kind="stable")
    starts, ends = starts[by], np.maximum.accumulate(ends[by])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return np.stack([starts[new], ends[np.append(new[1:], True)]], 1)


def search_texts(texts: pa.Array, before: pa.Array, benchmark: Benchmark, shard_bytes: int) -> list[dict]:
    """What the benchmark shares with each text, together with what was found in it ``before``."""
    out = []
    for first, hashes, bounds in hash_words(plain_words(texts), shard_bytes):
        places, window, length, words = benchmark.search(hashes, bounds)
        most, where = benchmark.longest(words, places, window) if len(places) else (places, places)
        edges = np.searchsorted(places, bounds)
        for i, n in enumerate(np.diff(bounds).tolist()):
            old = before[first + i].as_py()
            hits = [(h["start"], h["end"]) for h in old["hits"]] if old else []
            items, longest = set(old["items"]) if old else set(), old and old["longest"]
            if edges[i] < edges[i + 1]:
                here = slice(edges[i], edges[i + 1])
                starts = places[here] - bounds[i]
                items |= benchmark.items_of(np.unique(window[here]))
                best = int(np.argmax(most[here]))
                if not longest or most[here][best] > longest["n_words"]:
                    item = benchmark.item[where[here][best]]
                    longest = {"n_words": int(most[here][best]), "start": int(starts[best]),
                               "item_id": benchmark.ids[item],
                               "item_start": int(where[here][best] - benchmark.bounds[item])}
                old_hits = np.array(hits, np.int64).reshape(-1, 2)
                hits = covered(np.concatenate([starts, old_hits[:, 0]]),
                               np.concatenate([starts + length[here], old_hits[:, 1]])).tolist()
            out.append({"n_words": n, "n_hit": sum(b - a for a, b in hits), "items": sorted(items), "longest": longest,
                        "hits": [{"start": a, "end": b} for a, b in hits]})
    return out


def searcher(shared: Broadcast, shard_bytes: int) -> Callable[[Column, Column], Column]:
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        return pa.array(search_texts(texts, before, shared.value, shard_bytes), before.type)

    return search


def find_benchmark(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = 10, into: str = "leaks",
                   shard_bytes: int = 1 << 21, block_bytes: int = 1 << 25) -> DataFrame:
    """Add column ``into``: what each document shares with the benchmark's items.

    Words are runs of letters and digits, A-Z in lower case; all characters
    beyond ASCII count as letters.  A window is ``window`` words of one item in
    a row, or all words of a shorter item.  The new column holds ``n_words``,
    ``n_hit`` (words inside a window), ``items`` (sorted ids of the items with
    such a window), ``longest`` (the longest verbatim match with an item, and
    where it starts in both; NULL without a hit) and ``hits`` (spans of words).

    All rows and columns stay, repeated ones too; a column already named
    ``into`` is replaced.  A NULL or empty text has no words.  Items of one id
    count as one, a NULL id is listed as an empty one, and items without words
    match nothing.  Executors hold one block of items, about ``block_bytes`` of
    text, at a time; a larger benchmark takes as many passes over the documents.
    """
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                         F.col(item_text).alias("words")).where("words <> ''").distinct()
    blocks = (items.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // block_bytes + 1
    before: Column = F.lit(None).cast(FOUND)
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("id", "words"), F.lit(blocks)) == block).orderBy("id", "words").toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(
            Benchmark(some["id"].to_pylist(), some["words"].combine_chunks(), window))
        docs = docs.withColumn(into, searcher(shared, shard_bytes)(F.col(text), before))
        if blocks > 1:
            docs = written(docs, "benchmark-search")
        before = F.col(into)
    return docs


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that share no window with any item; options as for :func:`find_benchmark`."""
    found = find_benchmark(docs, items, **options | {"into": "_leaks"})
    return found.where("_leaks.n_hit = 0").drop("_leaks")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items of which it has ten words in a row, or a whole short item."""
    send_few_texts(spark)
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"), "leaks.longest")
