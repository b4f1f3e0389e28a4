"""Group spelling variants: words one letter apart, found by partition-and-enumerate signatures.

The letters of a word, with repeats, form a binary vector.  One replaced letter
changes it in two places, one added or missing letter in one place.  So the
alphabet is cut into parts, and a word's signatures are its letters without two
of the parts (for words of equal length) or without one (for lengths one
apart): whatever the change, some choice of parts leaves it out, and the two
words have that signature in common.  Words that share one are compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.texts import written

LETTERS = "A-Za-zÀ-ÿ"


def _count(batches: Iterator[pa.RecordBatch], letters: str, least: int, most: int = 300_000) -> Iterator[pa.RecordBatch]:
    """The task's words and their counts, handed on whenever there are ``most`` different ones."""
    run, seen = re.compile(f"[{letters}]{{{least},}}"), Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                          ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            seen.update(run.findall((text.as_py() or "").encode("utf-8", "replace").lower().decode()))
            if len(seen) >= most:
                yield rows()
                seen.clear()
    yield rows()


def count_words(docs: DataFrame, *, text: str = "text", letters: str = LETTERS, least_letters: int = 6,
                least_count: int = 5) -> DataFrame:
    """Words (unbroken runs of ``letters``, A-Z in lower case) and how often they occur, as ``word`` and ``n``."""
    return (docs.select(F.col(text)).mapInArrow(lambda b: _count(b, letters, least_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def alphabet_parts(words: DataFrame, parts: int) -> list[str]:
    """The alphabet in parts that hold about equally many letters of the words."""
    held = [[0, ""] for _ in range(parts)]
    for letter, n in (words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
                      .orderBy(F.desc("count"), "letter").collect()):
        lightest = min(held)
        lightest[0] += n
        lightest[1] += letter
    return [letters for _, letters in held]


def signatures(changes: int, parts: list[str], length: Column) -> list[Column]:
    """One signature for every choice of ``changes`` parts: the length and the other parts' letters."""
    return [F.xxhash64(F.lit(changes), F.lit(number), length, F.translate("_letters", "".join(left_out), ""))
            for number, left_out in enumerate(combinations(parts, changes))]


def near_words(words: DataFrame, *, parts_of_equal: int = 6, parts_of_longer: int = 4) -> DataFrame:
    """All pairs of words that differ by one replaced, added or missing letter, in both directions.

    ``words`` has different words in ``word``, and ``n``.  Returns ``word``,
    ``near`` and ``near_n``.  More parts make signatures more selective and more numerous.
    They take hundreds of times the space of the words' compressed files, by which
    Spark would choose to gather one side on the driver, so the joins are merges.
    """
    length = F.length("word")
    words = words.withColumn("_letters", F.array_join(F.array_sort(F.split("word", "")), ""))
    equal = signatures(2, alphabet_parts(words, parts_of_equal), length)
    longer = alphabet_parts(words, parts_of_longer)

    def side(name: str, others: list[Column]) -> DataFrame:
        return words.select(F.explode(F.array(*equal, *others)).alias("_key"),
                            F.col("word").alias(name), F.col("n").alias(f"{name}_n"))

    a = side("a", signatures(1, longer, length + 1))
    b = side("b", signatures(1, longer, length))
    pairs = a.join(b.hint("merge"), "_key").where(
        ((F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))

    def seen_from(word: str, near: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(f"{near}_n").alias("near_n"))

    return (pairs.select("a", "a_n", "b", "b_n").distinct()
            .select(F.inline(F.array(seen_from("a", "b"), seen_from("b", "a")))))


def follow_forms(links: DataFrame, times_as_often: int) -> DataFrame:
    """From ``word`` and ``form`` to ``word`` and ``root``, the last form of the chain.

    Every pass doubles the steps taken.  Counts grow ``times_as_often`` with
    each step, so no chain has more steps than that allows below 2**63.
    """
    steps, roots = 1, written(links.select("word", F.col("form").alias("root")), "spelling-roots")
    while times_as_often**steps < 2**63:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = roots.join(onward.hint("merge"), "root", "left")
        if steps > 1 and further.where("_next IS NOT NULL").isEmpty():
            break
        roots = written(further.select("word", F.coalesce("_next", "root").alias("root")), "spelling-roots")
        steps *= 2
    return roots


def group_variants(docs: DataFrame, *, text: str = "text", letters: str = LETTERS, least_letters: int = 6,
                   least_count: int = 5, times_as_often: int = 5) -> DataFrame:
    """Usual form of every word that documents use often enough; one row per word.

    A word's ``form`` is the most frequent of the words near it (ties: the first
    in code-point order), if that one occurs at least ``times_as_often`` (2 or more) as
    often; NULL otherwise.  ``root`` follows forms to the last one and is the
    word itself if it has none.  ``n``, ``form_n`` and ``n_near`` are the counts
    of the word, its form and the words near it.  Only the text column is
    read; NULL and empty texts have no words, and repeated rows count again.
    """
    words = written(count_words(docs, text=text, letters=letters, least_letters=least_letters,
                                least_count=least_count), "spelling-words")
    best = (near_words(words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less_often"), "near")).alias("_best")))
    usual = F.col("_best.near").isNotNull() & (-F.col("_best.less_often") >= times_as_often * F.col("n"))
    found = written(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("_best.near")).alias("form"),
        F.when(usual, -F.col("_best.less_often")).alias("form_n")), "spelling-forms")
    roots = follow_forms(found.where("form IS NOT NULL"), times_as_often)
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
