"""Token alignment against a byte-by-byte comparison.  All texts are made up for these tests."""

import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from marketlens.llm import alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name)
         for name in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]
TEXTS = ["The quick brown fox jumps over the lazy dog.", "naïve café — 漢字 😀 façade", "x" * 300, "antidisestablishmentarianism!",
         "<|endoftext|> and <s> are plain text", "two  spaces\tand\n\nlines ", " leading", "1234567890 12.5%", "ﬁ ½ ①",
         "the the the", "don't we'll I'VE", None, "", " ", "▁", "\u0000 zero", "The lazy dog. " * 500]


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(*PATHS)


def brute(aligner, text):
    """Groups and links from the token that holds each byte; None if the bytes differ."""
    a, b = aligner.a.encode([text])[0], aligner.b.encode([text])[0]
    of_a = [i for i, t in enumerate(a) for _ in aligner.a.token_bytes[t]]
    of_b = [i for i, t in enumerate(b) for _ in aligner.b.token_bytes[t]]
    whole = (" " + text).encode()
    if not text or any(b"".join(side.token_bytes[t] for t in ids) != whole for side, ids in ((aligner.a, a), (aligner.b, b))):
        return None
    links, groups = sorted(set(zip(of_a, of_b))), [([], [])]
    for at, (i, j) in enumerate(zip(of_a, of_b)):
        if at and i != of_a[at - 1] and j != of_b[at - 1]:
            groups.append(([], []))
        for side, number, ids in ((0, i, a), (1, j, b)):
            if not at or number != (of_a, of_b)[side][at - 1]:
                groups[-1][side].append(str(ids[number]))
    return a, b, ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups), [(a[i], b[j]) for i, j in links]


def test_byte_pairs_equal_the_tokenizer_of_the_file(aligner):
    tokenizer = Tokenizer.from_file(PATHS[0])
    tokenizer.encode_special_tokens = True
    texts = [t for t in TEXTS if t]
    assert aligner.a.encode(texts) == [tokenizer.encode(" " + t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("most_common_pairs", [0, 20, 1_000_000])
def test_alignment_equals_brute_force(spark, aligner, most_common_pairs):
    rows = [*enumerate(TEXTS), (3, TEXTS[0]), (None, TEXTS[4])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_a string").repartition(3)
    got = alignment.align_tokens(docs, *PATHS, keep_groups=True, most_common_pairs=most_common_pairs).collect()
    found = [brute(aligner, t or "") for _, t in rows]
    documents = Counter(pair for f in found if f for pair in set(f[3]))
    highest = {}
    for (a, _), n in documents.items():
        highest[a] = max(n, highest.get(a, 0))
    wanted = []
    for (doc_id, _), f in zip(rows, found):
        if f is None:
            wanted.append((doc_id, 0, 0, 0, 0, 0, 0, "", ""))
            continue
        a, b, groups, links = f
        wanted.append((doc_id, len(a), len(b), groups.count(";") + 1, len(links),
                       sum(documents[p] == highest[p[0]] for p in links), sum(documents[p] for p in links),
                       hashlib.sha256(groups.encode()).hexdigest(), groups))
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    assert 0 < sum(f is None for f in found) < 10


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(docs, *PATHS).count() == 0
