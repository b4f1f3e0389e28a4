"""Quality filter: fixed base rules plus a decision list learned from labels.

Sequential covering grows one conjunction of thresholds at a time until it
matches no good document, prunes it on held-out rows, keeps it when it is
precise there, removes what it covers and goes on.  The result is an ordered
list of plain conditions, applied to all documents as one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.texts import WHITE_SPACE, read, text_bytes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals")
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

# What the learned rules may test: shares that do not depend on text length.
FEATURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
}


def count_text(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one text."""
    words = text.split()
    n = len(words)
    letters = text.translate(None, WHITE_SPACE)
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        first: dict = {}
        covered = bytearray(n)
        for at, window in enumerate(windows):
            start = first.setdefault(window, at)
            if start != at:
                covered[at:at + 3] = covered[start:start + 3] = b"\1\1\1"
        repeated = covered.count(1)
    return (n, len(letters.decode("utf-8", "replace")),
            len(letters) - len(letters.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines),
            len(letters) - len(letters.translate(None, CAPITALS)))


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(text: pa.Array) -> pa.Array:
    rows = [count_text(t) for t in text_bytes(text)]
    columns = zip(*rows) if rows else [[] for _ in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, counts: str) -> Column:
        part, whole = FEATURES[self.feature]
        value = F.col(f"{counts}.{part}") / F.greatest(F.col(f"{counts}.{whole}"), F.lit(1))
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _matches(rule: Rule, x: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for c in rule:
        hit &= x[c.feature] >= c.threshold if c.above else x[c.feature] < c.threshold
    return hit


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the best information gain until no good row is left."""
    rule: Rule = ()
    hit = np.ones(len(bad), bool)
    while len(rule) < max_conditions and (hit & ~bad).any():
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        best = (0.0, None, None)
        for name, values in x.items():
            inside = np.unique(values[hit])
            middles = (inside[1:] + inside[:-1]) / 2
            if len(middles) > 128:
                middles = middles[np.linspace(0, len(middles) - 1, 128).astype(int)]
            for threshold in middles:
                for above in (True, False):
                    now = hit & ((values >= threshold) == above)
                    p1, n1 = (now & bad).sum(), (now & ~bad).sum()
                    if p1:
                        gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                        if gain > best[0]:
                            best = (gain, Condition(name, above, float(threshold)), now)
        if best[1] is None:
            break
        rule, hit = (*rule, best[1]), best[2]
    return rule


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, *, min_precision: float = 0.98,
                min_covered: int = 3, max_rules: int = 12, max_conditions: int = 4) -> list[Rule]:
    """Ordered rules that recognise ``bad`` rows; every third row is held out for pruning."""
    held = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < max_rules and (left & bad & ~held).sum() >= min_covered:
        grow, prune = left & ~held, left & held
        rule = _grow({k: v[grow] for k, v in x.items()}, bad[grow], max_conditions)

        def worth(r: Rule) -> float:
            hit = _matches(r, x, len(bad)) & prune
            p, n = (hit & bad).sum(), (hit & ~bad).sum()
            return (p - n) / (p + n) if p + n else -1.0

        if not rule:
            break
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        hit = _matches(rule, x, len(bad)) & left
        if (hit & bad).sum() < min_covered or (hit & bad).sum() < min_precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def base_failed(counts: str) -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    n = F.col(f"{counts}.n_words")
    return (n < 50) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * n)


def rules_from_labels(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id",
                      text: str = "text", max_labelled: int = 20_000) -> list[Rule]:
    """Learn the decision list from at most ``max_labelled`` labelled documents.

    The sample is the labels with the smallest hash of their id, so it is the
    same on every run.  Its bound also bounds the broadcast and what reaches
    the driver (a few numbers a row).  Documents that fail the base rules
    teach nothing here.  Repeated labels of one id count once, as bad if any is.
    """
    sample = (labels.where(F.col(doc_id).isNotNull() & F.col("quality").isNotNull())
              .groupBy(F.col(doc_id).alias("_id")).agg(F.min("quality").alias("_quality"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))
    rows = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
            .join(F.broadcast(sample), "_id")
            .select("_id", "_quality", text_counts("_text").alias("_c"))
            .where(~base_failed("_c")).select("_id", "_quality", "_c.*")
            .orderBy(F.xxhash64("_id"), *COUNTS).limit(max_labelled).toPandas())
    x = {name: rows[part].to_numpy(float) / np.maximum(rows[whole].to_numpy(float), 1)
         for name, (part, whole) in FEATURES.items()}
    return learn_rules(x, rows["_quality"].to_numpy(int) == 0)


def first_rule(rules: list[Rule], counts: str) -> Column:
    """Text of the first rule that holds, or NULL, as one conditional expression."""
    result = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(counts)
        result = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(result)
    return result


def judge_quality(docs: DataFrame, rules: list[Rule], *, text: str = "text",
                  into: str = "quality_verdict") -> DataFrame:
    """Add column ``into``: the counts, ``base_failed``, the ``rule`` that rejects, ``kept``.

    A NULL or empty text has zero counts and fails the base rules.  Every row
    is judged on its own, so repeated rows get equal verdicts; other columns
    stay as they are, except one already named ``into``, which is replaced.
    """
    counted = docs.withColumn(into, text_counts(F.col(text)))
    judged = counted.withColumn(into, F.struct(
        f"{into}.*", base_failed(into).alias("base_failed"), first_rule(rules, into).alias("rule")))
    return judged.withColumn(into, F.struct(
        f"{into}.*", (~F.col(f"{into}.base_failed") & F.col(f"{into}.rule").isNull()).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, with rules learned from ``labels``."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    rules = rules_from_labels(docs, read(spark, data_dir, "labels"))
    return judge_quality(docs, rules).select(
        "doc_id", *(f"quality_verdict.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "rule")))
