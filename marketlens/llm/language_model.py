"""Score documents by a word-pair language model with stupid backoff.

The model is counted on the same corpus, over all of its words and pairs.  A
word pair seen at least twice scores its count over that of its first word; any
other falls back to 0.4 times the share of its second word.  Pairs of two common
words are counted first and scored where the text is.  Every occurrence of any
other word is spread by that word, with the words before and after it.  All
occurrences of the word meet there, so its own count and those of its pairs are
known, and each pair's score is the sum of what its two words add.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import read, send_few_texts, written
from marketlens.llm.word_hashes import hash_words

START, END, FIRST_WORD = 0, 1, 2
COLUMNS = ["of_text", "_row", "word", "before", "after"]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [hashes for _, hashes, _ in hash_words(batch.column(0))]
        if found:
            words, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def frequent_words(counted: DataFrame, most: int) -> pd.DataFrame:
    """Up to ``most`` words, by falling count.

    A histogram of the counts, a few thousand rows for any corpus, tells from
    which count on they fit, so no others leave their partitions.  Words of
    nearly equal count come all or not at all.
    """
    step = F.floor(F.ln("n") * 64).cast("int")
    steps = counted.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("step")
    fitting = steps["step"][steps["words"][::-1].cumsum()[::-1] <= most]
    if fitting.empty:
        return pd.DataFrame({"word": [], "n": []}, dtype=np.int64)
    return counted.where(step >= int(fitting.iloc[0])).toPandas().sort_values(["n", "word"], ascending=[False, True])


class WordCodes:
    """Short numbers for frequent words, by falling frequency; the hash for all others.

    Codes below ``common`` are those of common words, ``START`` and ``END``.
    """

    def __init__(self, hashes: np.ndarray, common_words: int) -> None:
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order + FIRST_WORD
        self.common = min(common_words, len(hashes)) + FIRST_WORD

    def code(self, hashes: np.ndarray) -> np.ndarray:
        own = (hashes >> np.uint64(2) | np.uint64(1 << 62)).view(np.int64)  # above all numbers
        if not len(self.hashes):
            return own
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], own)


def text_words(texts: pa.Array, codes: WordCodes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, lengths, words, words before, words after) of consecutive texts."""
    for first, hashes, bounds in hash_words(texts):
        word, lengths = codes.code(hashes), np.diff(bounds)
        before, after = np.roll(word, 1), np.roll(word, -1)
        before[bounds[:-1][lengths > 0]] = START
        after[bounds[1:][lengths > 0] - 1] = END
        yield first, lengths, word, before, after


def _count_common(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Counts of the common pairs; START twice counts the texts with words, END twice all words."""
    size = shared.value.common
    counts = np.zeros((size, size), np.int64)
    for batch in batches:
        for _, lengths, word, before, _ in text_words(batch.column(0), shared.value):
            here = (word < size) & (before < size)
            np.add.at(counts.reshape(-1), before[here] * size + word[here], 1)
            counts[START, START] += (lengths > 0).sum()
            counts[END, END] += len(word)
    pairs = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts.reshape(-1)[pairs])], ["pair", "n"])


def _spread_words(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """A row per text with the score of its common pairs, and one for each word that is not common.

    The former have a negative ``word`` of their own, so they spread as well.
    Only they have ``of_text``: the id, the number of words and that score.
    """
    codes, scores = shared.value
    for batch in batches:
        ids, numbers = batch.column("doc_id"), batch.column("_row").to_numpy()
        for first, lengths, word, before, after in text_words(batch.column("_t"), codes):
            texts, row = len(lengths), np.repeat(np.arange(len(lengths)), lengths)
            here = (word < codes.common) & (before < codes.common)
            base = np.bincount(row[here], scores[before[here], word[here]], texts).astype(np.float64)
            own, none = numbers[first:first + texts], pa.array(np.zeros(texts, np.int64))
            of_text = pa.StructArray.from_arrays(
                [ids.slice(first, texts), pa.array(lengths.astype(np.int64)), pa.array(base)], ["doc_id", "n_words", "base"])
            yield pa.RecordBatch.from_arrays([of_text, pa.array(own), pa.array(-1 - own), none, none], COLUMNS)
            rare = np.flatnonzero(word >= codes.common)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(rare), of_text.type), pa.array(own[row[rare]]), pa.array(word[rare]),
                 pa.array(before[rare]), pa.array(after[rare])], COLUMNS)


def score_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    numbered_words: int = 65_000, common_words: int = 1000, backoff: float = 0.4,
                    min_count: int = 2) -> DataFrame:
    """Log10 score of every document; one row per document.

    Returns ``doc_id``, ``n_words``, ``log_score`` (sum over the words) and
    ``word_score`` (mean per word; NULL for a text without words, or NULL).
    Every word and pair of the corpus has its own count.  The results do not
    depend on ``numbered_words``, the frequent words that are shuffled as short
    numbers, nor on ``common_words``, whose square bounds the table of common
    pairs that is broadcast; what is shuffled per word is at most as frequent as
    the word after the common ones.  Ids are carried along and may repeat or be
    NULL; other columns are not read.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_t"))
    counted = written(docs.select("_t").mapInArrow(_count_words, "word long, n long")
                      .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    top = frequent_words(counted, max(numbered_words, common_words))
    codes = WordCodes(top["word"].to_numpy(np.int64).view(np.uint64), common_words)
    context, size = docs.sparkSession.sparkContext, codes.common
    codes_only = context.broadcast(codes)
    common = (docs.select("_t").mapInArrow(lambda b: _count_common(b, codes_only), "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    pairs = np.zeros((size, size), np.int64)
    pairs.reshape(-1)[common["pair"].to_numpy(np.int64)] = common["n"].to_numpy(np.int64)
    counts = np.concatenate([[pairs[START, START], 0], top["n"].to_numpy(np.int64)[:size - FIRST_WORD]])
    logs = np.log10(np.maximum(counts, 1))
    log_back = float(np.log10(backoff / max(pairs[END, END], 1)))
    scores = np.where(pairs >= min_count, np.log10(np.maximum(pairs, 1)) - logs[:, None], log_back + logs)
    shared = context.broadcast((codes, scores))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    with_before = Window.partitionBy("word", "before")
    whole_word = (Window.partitionBy("word").orderBy("before")  # the order saves a sort
                  .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = (docs.withColumn("_row", F.monotonically_increasing_id())
            .mapInArrow(lambda b: _spread_words(b, shared), f"of_text struct<doc_id: {id_type}, n_words: long, "
                        "base: double>, _row long, word long, before long, after long")
            .withColumn("_n", F.count(F.lit(1)).over(whole_word))
            .withColumn("_n_before", F.count(F.lit(1)).over(with_before))
            .withColumn("_n_after", F.count(F.lit(1)).over(Window.partitionBy("word", "after"))))

    def log_count(word: str) -> Column:
        """Of a common word; NULL for others, which add theirs where they are spread to."""
        return F.get(F.lit(logs.tolist()), F.when(F.col(word) < size, F.col(word)).cast("int"))

    as_second = (F.when(F.col("_n_before") >= min_count, F.log10("_n_before") - F.coalesce(log_count("before"), F.lit(0.0)))
                 .otherwise(log_back + F.log10("_n")))
    common_after = F.col("after") < size  # has no row of its own
    as_first = (F.when(F.col("after") == END, 0.0)
                .when(F.col("_n_after") >= min_count, F.when(common_after, F.log10("_n_after")).otherwise(0.0) - F.log10("_n"))
                .otherwise(F.when(common_after, log_back + log_count("after")).otherwise(0.0)))
    part = F.when(F.col("word") < 0, F.col("of_text.base")).otherwise(as_second + as_first)
    return (rows.withColumn("_part", part).groupBy("_row")
            .agg(F.max("of_text.doc_id").alias("doc_id"), F.sum("of_text.n_words").alias("n_words"),
                 F.sum("_part").alias("log_score"))
            .select("doc_id", "n_words", "log_score",
                    F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("word_score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, by counts over all of them."""
    send_few_texts(spark)
    return score_documents(read(spark, data_dir, "documents"))
