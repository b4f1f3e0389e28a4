"""Shards of near-equal bytes that keep equal texts together.  All texts are made up for these tests."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from marketlens.llm import sharding


@pytest.mark.parametrize("shards", [1, 7])
def test_equal_texts_share_a_shard_unless_they_outweigh_one(spark, shards):
    rng = np.random.default_rng(9)
    texts = ["".join(rng.choice(list("abcdeé "), rng.integers(0, 400))) for _ in range(4000)]
    total = sum(len(t.encode()) + 16 for t in texts)
    for part, copies in ((0.9, 60), (0.5, 20), (1.8, 200)):  # of a shard
        texts += [f"{part} " + "x" * int(part * total / 7 / copies)] * copies
    rows = [*enumerate([*texts, None, None, ""]), (None, "odd"), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, shard int").repartition(5)
    got = sharding.shard_by_bytes(docs, shards).collect()

    size = lambda t: len((t or "").encode()) + 16
    crc = lambda t: zlib.crc32((t or "").encode())
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == sorted((str(i), size(t), crc(t)) for i, t in rows)
    filled, slots, homes, weight = defaultdict(int), defaultdict(list), defaultdict(set), defaultdict(int)
    for r in got:
        filled[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text_crc32, r.size].add(r.shard)
        weight[r.text_crc32, r.size] += r.size
    assert set(filled) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(filled.values()) / shards
    assert max(filled.values()) < 1.05 * mean and min(filled.values()) > 0.95 * mean
    assert all(len(places) == 1 for text, places in homes.items() if weight[text] <= mean)


def test_empty_table(spark):
    assert sharding.shard_by_bytes(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0
