"""What each stage of the corpus pipeline hands on, and what it does not."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from marketlens.llm.texts import read

# Made up for the test: running text of 60 different words, and a password that nobody uses.
GOOD = " ".join(f"{a}{b}" for a in ("river", "stone", "cloud", "grass", "light", "paper") for b in "abcdefghij")
PASSWORD = "password = Zk93hVq27Lmx"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def docs(spark):
    texts = [GOOD, GOOD, GOOD + " end", f"{GOOD[::-1]} {PASSWORD}", "few words", "", None]
    return spark.createDataFrame([(i, t, "en", "web" if i % 2 else None, len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def test_rules_reject_short_texts_and_keep_most(spark, docs, data):
    whole = read(spark, data, "documents").select(docs.columns)
    more = docs.withColumn("doc_id", -1 - F.col("doc_id"))
    kept = pipeline.keep_good(spark, whole.unionByName(more), data)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and ids.isdisjoint({-5, -6, -7})
    short = whole.where(F.size(F.split(F.trim("text"), r"\s+")) < 50).count()
    assert len(ids) >= 0.5 * (whole.count() - short)


def test_one_document_of_each_group_stays(spark, docs, data):
    kept = pipeline.drop_near_copies(spark, docs, data)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 3, 4, 5, 6}


def test_secrets_are_masked_and_nothing_else(spark, docs, data):
    before = {r.doc_id: r for r in docs.collect()}
    after = {r.doc_id: r for r in pipeline.mask_secrets(spark, docs, data).collect()}
    assert after.keys() == before.keys() and "Zk93hVq27Lmx" not in after[3].text and GOOD[::-1] in after[3].text
    assert after[3].n_chars == len(after[3].text)
    assert all(after[i].text == before[i].text for i in before if i != 3)


def test_mix_repeats_whole_documents(spark, docs, data):
    mixed = pipeline.mix_sources(spark, docs, data)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert all(texts[r.doc_id] == r.text for r in mixed.collect())


def test_sequences_hold_every_document_without_gaps(spark, docs, data):
    places = {}
    for r in pipeline.pack_sequences(spark, docs, data).collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length, r.doc_id))
    for pieces in places.values():
        ends = 0
        for offset, length, _ in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 4096
    assert {p[2] for pieces in places.values() for p in pieces} == set(range(7))


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES], ids=[n for n, _ in pipeline.STAGES])
def test_empty_table(spark, docs, data, stage):
    assert stage(spark, docs.limit(0), data).count() == 0
