"""Benchmark search against a brute-force scan of all windows.  All texts are made up for these tests."""

import re

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(texts, items, window):
    """Per text: number of words, words hit, item ids, length of the longest match."""
    out = []
    for text in map(words, texts):
        hit, found, longest = set(), set(), 0
        for item_id, item in ((i, words(t)) for i, t in items):
            size = min(window, len(item))
            for j in range(len(item) - size + 1 if item else 0):
                for p in range(len(text) - size + 1):
                    if text[p:p + size] == item[j:j + size]:
                        hit |= set(range(p, p + size))
                        found.add(str(item_id) if item_id is not None else "")
                        n = size
                        while p + n < len(text) and j + n < len(item) and text[p + n] == item[j + n]:
                            n += 1
                        longest = max(longest, n)
        out.append((len(text), len(hit), sorted(found), longest))
    return out


def some_texts(seed, count, most, letters="abc"):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(list(letters), rng.integers(0, most))) for _ in range(count)]


@pytest.fixture(scope="module")
def case():
    items = [(i, t) for i, t in enumerate(some_texts(1, 30, 25))]
    items += [(3, "a  b;C"), (None, "zz É é x" + " b" * 9), (40, ""), (41, None), (42, "?!"), (43, items[5][1]), (43, items[5][1])]
    texts = some_texts(2, 60, 80, "abcd") + [None, "", "!!", items[4][1], "ZZ É é X" + " B" * 30, "a b c " * 300]
    return texts, items


def check(found, texts, items, window):
    wanted = brute(texts, items, window)
    got = [(r["n_words"], r["n_hit"], list(r["items"]), r["longest"]["n_words"] if r["longest"] else 0) for r in found]
    assert got == wanted
    by_id = {}
    for item_id, text in items:
        by_id.setdefault("" if item_id is None else str(item_id), []).append(words(text))
    for text, row in zip(texts, found):
        if near := row["longest"]:
            passage = words(text)[near["start"]:near["start"] + near["n_words"]]
            assert any(passage == t[near["item_start"]:near["item_start"] + near["n_words"]]
                       for t in by_id[near["item_id"]])


@pytest.mark.parametrize("shard_bytes", [100, 1 << 20])
@pytest.mark.parametrize("window", [1, 4, 10])
def test_suffix_arrays_find_every_window(case, window, shard_bytes):
    texts, items = case
    distinct = sorted({("" if i is None else str(i), t) for i, t in items if t})
    benchmark = decontamination.Benchmark([i for i, _ in distinct], pa.array([t for _, t in distinct]), window)
    found = decontamination.search_texts(pa.array(texts), pa.nulls(len(texts)), benchmark, shard_bytes)
    check(found, texts, items, window)


@pytest.mark.parametrize("block_bytes", [200, 1 << 25])
def test_search_keeps_rows_and_columns(spark, case, block_bytes):
    texts, items = case
    docs = spark.createDataFrame([(i, t, f"x{i}") for i, t in enumerate(texts)], "n_hit long, text string, leaks string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark(docs, bench, window=6, block_bytes=block_bytes).orderBy("n_hit").collect()
    assert [r.text for r in found] == texts
    check([r.leaks.asDict(True) for r in found], texts, items, 6)
    clean = decontamination.drop_contaminated(docs, bench, window=6)
    assert clean.columns == docs.columns
    assert sorted(r.n_hit for r in clean.collect()) == [i for i, r in enumerate(brute(texts, items, 6)) if not r[1]]


def test_empty_tables(spark, case):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, none).count() == 2
    assert decontamination.find_benchmark(docs.limit(0), none).count() == 0
