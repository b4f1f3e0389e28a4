"""Spelling variants against a comparison of all words with each other.  All texts are made up for these tests."""

import re
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import spelling


def near(a, b):
    """One inserted, deleted or replaced character."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zà-ÿÀ-ß]+", (t or "").encode().lower().decode()))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, out = {}, {}
    for word, n in words.items():
        others = [w for w in words if near(word, w)]
        best = min(others, key=lambda w: (-words[w], w), default=None)
        out[word] = len(others)
        if best and words[best] >= 5 * n:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return sorted((w, forms.get(w), root(w), n, out[w], words.get(forms.get(w))) for w, n in words.items())


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcé"), rng.integers(6, 8))) for _ in range(150)]
    words += ["letters", "letterz", "leterz", "leteraz", "Letters", "ÀÉÎÕÜß", "ÀÉÎÕÜ×", "àéîõüß", "aaaaaaaa", "aaaaaaa"]
    times = [int(5 ** rng.uniform(0.5, 5)) for _ in words]
    times[150:] = [3200, 640, 128, 25, 10, 30, 6, 5, 5, 26]
    rows = [f"{w}, " * n for w, n in zip(words, times)]
    return [*rows, None, "", "short one two", rows[0], "letters" * 2000, "x1letters2y"]


def test_variants_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "word long, text string, n string")
    got = sorted(tuple(r) for r in spelling.group_variants(docs).collect())
    wanted = brute(texts)
    assert got == wanted
    assert any(w[2] not in (w[0], w[1]) for w in wanted)  # a chain of two forms


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling.group_variants(docs).count() == 0
    assert spelling.group_variants(docs.limit(0)).count() == 0


def test_no_side_of_a_join_is_gathered_on_the_driver(spark):
    words = spark.createDataFrame([("letters", 9), ("letterz", 5)], "word string, n long")
    docs = spark.createDataFrame([("letters " * 30 + "letterz " * 5,)], "text string")
    for found in (spelling.near_words(words), spelling.group_variants(docs)):
        assert found.count() == 2
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
