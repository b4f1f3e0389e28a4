"""Text operators against brute force, exact round trips and held-out labels.

All texts, secrets and pages below are made up for these tests.
"""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (extraction, fingerprints, language_model, mixing, near_copies, packing,
                            quality_rules, repeated_passages, secrets, sharding)
from marketlens.llm.components import connected_components
from tests.conftest import data_root

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vu") for b in ("ba", "den", "fir", "go", "hus", "jal")]
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"  # the last one clashes


def prose(seed: int, n: int) -> list[str]:
    return [WORDS[i] + str(j) for i, j in np.random.default_rng(seed).integers(0, (len(WORDS), 9), (n, 2))]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base = prose(0, 300)
    edited = base[:150] + ["changed"] + base[151:]
    passage = prose(1, 60)
    texts = [" ".join(base), " ".join(base), " ".join(edited), " ".join(prose(2, 80) + passage + prose(3, 40)),
             " ".join(passage + prose(4, 200)), None, "", "  \n\t ", "one two", "one two", " ".join(prose(5, 3000)),
             "é ß 漢字  x\n" * 40, " ".join(["same"] * 120)]
    out = [(i * 3, t, "en", f"s{i % 3}" if i % 5 else None, "x") for i, t in enumerate(texts)]
    return [*out, out[3], (None, texts[3], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_quality_counts_and_empty_table(docs, rows, empty):
    got = quality_rules.judge_quality(docs, []).select("doc_id", "quality_verdict.*").collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[36].n_repeat_words == 120 and by_id[36].base_failed
    assert by_id[15].n_words == 0 and not by_id[15].kept
    assert by_id[33].n_dup_lines == 39
    assert by_id[0].kept and by_id[0].n_words == 300
    assert quality_rules.judge_quality(empty, []).count() == 0


def test_learned_rules_find_held_out_junk():
    rng = np.random.default_rng(3)
    bad = rng.random(3000) < 0.2
    x = {"a": np.where(bad, 0.8, 0.1) + rng.random(3000) * 0.2, "b": rng.random(3000)}
    rules = quality_rules.learn_rules({k: v[:2000] for k, v in x.items()}, bad[:2000])
    found = np.zeros(1000, bool)
    for rule in rules:
        found |= quality_rules._matches(rule, {k: v[2000:] for k, v in x.items()}, 1000)
    assert (found == bad[2000:]).mean() > 0.99


def test_secrets_by_owner(spark):
    live, copied = "Zk3vPq9LmX7cTn2RwYb8", "Ab1Cd2Ef3Gh4Ij5Kl6Mn"
    rows = [(i, f"é use {copied} here", f"owner{i}") for i in range(6)]
    rows += [(6, f"mine {live}", "me"), (7, 'API_KEY = "abcdef1" and token: abc', None), (8, None, "me")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.find_secrets(docs)
    spans = {r.doc_id: r.s for r in found.select("doc_id", secrets.spans_text(F.col("secret_spans")).alias("s")).collect()}
    assert [spans[i] for i in range(6)] == [""] * 6 and spans[8] == ""
    assert spans[6] == "token:5:25" and spans[7] == "assign:0:18"
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(found).collect()}
    assert masked[6] == "mine [secret]" and masked[8] is None and copied in masked[0]


def test_fingerprints(docs, rows, empty):
    got = fingerprints.fingerprint_edits(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    text = {r[0]: r[1] or "" for r in rows}
    edit = text[30][:len(text[30]) - len(text[30]) // 4] + text[33][:len(text[30]) // 4]
    assert by_id[30].edited_sha256 == hashlib.sha256(edit.encode()).hexdigest()
    assert by_id[0].fingerprint == by_id[3].fingerprint and by_id[0].near_next == 1
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_shards_are_even_and_gapless(spark, empty):
    texts = ["hot " * 50] * 400 + [" ".join(prose(i, 20 + i % 90)) for i in range(800)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = sharding.shard_by_bytes(docs, 7).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 1200 and len(sizes) == 7 and sizes.max() < 1.03 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert sharding.shard_by_bytes(empty, 7).count() == 0


def test_mix_meets_targets(spark, docs, rows, empty):
    texts = [(i, " ".join(prose(i, 5 + i % 200)), None if i % 4 == 3 else f"s{i % 4}") for i in range(2000)]
    many = spark.createDataFrame(texts, "doc_id long, text string, source string")
    got = mixing.mix_sources(many).toPandas()
    again = mixing.mix_sources(many.repartition(5)).toPandas()
    assert len(got) == 2000 and got.copies.between(0, 2).all()
    assert dict(zip(got.doc_id, got.copies)) == dict(zip(again.doc_id, again.copies))
    got["taken"] = got.copies * got["size"]
    per = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(per.taken / per.target - 1) < 0.03).all()
    assert per.target.sum() == pytest.approx(1.5 * got["size"].sum())
    assert mixing.mix_sources(docs).count() == len(rows) and mixing.mix_sources(empty).count() == 0


def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, length=256).toPandas()
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    for doc_id, pieces in got.dropna(subset="doc_id").drop_duplicates(["doc_id", "piece"]).groupby("doc_id"):
        ids = np.array([*whole.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert pieces.length.sum() == len(ids)
        for p in pieces.itertuples():
            assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
    for _, s in got.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert list(s.offset) == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 256
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 256) + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_plain_words_go_straight_to_the_model():
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    whole, text = tokens.tokenizer, "Unusual words, thisisaverylongword qqzzx!! a s t"
    tokens.tokenizer = None  # only the marks need it
    tokens.update({mark: np.array(whole.encode(mark.decode()).ids, "<u4").tobytes() for mark in (b",", b"!!")})
    assert tokens.encode(text.encode()) == np.array(whole.encode(text).ids, "<u4").tobytes()


def brute_links(texts):
    sets = [frozenset(zip(*[w[k:] for k in range(5)])) if len(w) >= 5 else frozenset([tuple(w)] if w else [])
            for w in map(words, texts)]
    return [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))
            for i, a in enumerate(sets)]


def test_near_copies_match_brute_force(spark, docs, rows, empty):
    got = Counter((r.doc_id, r.n_links) for r in near_copies.near_copy_classes(docs).collect())
    assert got == Counter(zip([r[0] for r in rows], brute_links([r[1] for r in rows])))
    kept = [r.doc_id for r in near_copies.drop_near_copies(docs).collect()]
    assert 0 in kept and 3 not in kept and 6 not in kept and len(kept) == len(set(kept))
    assert near_copies.near_copy_classes(empty).count() == 0


def test_large_near_copy_group_in_blocks(spark):
    base = prose(9, 120)
    texts = [" ".join([*base[:i], f"edit{i}", *base[i + 1:]]) for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_copies.near_copy_classes(docs, block=16).collect()}
    assert [got[i].n_links for i in range(100)] == brute_links(texts)
    assert {r.class_id for r in got.values()} == {0}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (101, 102)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


def brute_repeats(rows, length=13):
    first = defaultdict(lambda: 2**63)
    for doc_id, text in rows:
        w = words(text)
        for k in range(len(w) - length + 1):
            key = tuple(w[k:k + length])
            first[key] = min(first[key], 2**63 - 1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        w, gone = words(text), set()
        for k in range(len(w) - length + 1):
            if first[tuple(w[k:k + length])] < (2**63 - 1 if doc_id is None else doc_id):
                gone |= set(range(k, k + length))
        left = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((str(doc_id), len(w), len(gone), hashlib.sha256(left).hexdigest()))
    return sorted(out)


def test_repeated_passages_match_brute_force(spark, docs, rows, empty):
    got = repeated_passages.remove_repeated(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == brute_repeats([r[:2] for r in rows])
    assert repeated_passages.remove_repeated(empty).count() == 0


def test_very_common_passage(spark):
    passage = prose(7, 20)
    rows = [(i, " ".join(prose(i + 50, i % 9) + passage + prose(i + 5000, 4))) for i in range(1300)]
    got = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == brute_repeats(rows)


def brute_scores(rows):
    texts = [words(r[1]) for r in rows]
    count = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([None, *t], t))
    count[None], total = sum(bool(t) for t in texts), sum(count.values())
    score = lambda a, w: np.log10(pairs[a, w] / count[a] if pairs[a, w] > 1 else 0.4 * count[w] / total)
    return sorted((str(r[0]), len(t), round(float(sum(score(*p) for p in zip([None, *t], t))), 4)) for r, t in zip(rows, texts))


@pytest.mark.parametrize("common_words", [0, 20, 1000])
def test_language_model_matches_brute_force(docs, rows, empty, common_words):
    got = language_model.score_documents(docs, common_words=common_words).collect()
    want = brute_scores(rows)
    have = sorted((str(r.doc_id), r.n_words, round(r.log_score, 4)) for r in got)
    assert [w[:2] for w in want] == [h[:2] for h in have]
    assert [w[2] for w in want] == pytest.approx([h[2] for h in have], abs=1e-3)
    assert language_model.score_documents(empty).count() == 0


def test_language_model_counts_every_rare_word(spark):
    numbers = np.random.default_rng(8).permutation(np.arange(120_000) % 80_000)
    rows = [(i, " ".join(f"w{n}" for n in part)) for i, part in enumerate(np.split(numbers, 120))]
    rows += [(200 + i, text) for i, (_, text) in enumerate(rows[:9])] + [(300, "w1 " * 50)]
    got = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = brute_scores(rows)
    assert [w[2] for w in want] == pytest.approx([r.log_score for r in sorted(got, key=lambda r: str(r.doc_id))], abs=1e-3)


def test_page_text_by_host_vote(spark):
    page = """<html><body><header>Top</header><div class="nav-menu"><a href=/>Home</a></div><div class="post post-{0}">
      <h1>Title {0}</h1><p>Fish &amp;   chips<br>twice {0}. {1}<ul><li>a<li>b</ul><div class="ad">Buy</div></div>
      <form>Mail<input></form><div id="comments">Nice!</div><script>var a="</p>";</script><footer>(c)</footer></body></html>"""
    rows = [(i, f"https://Shop.example.com/{i}", page.format(i, "word " * 30)) for i in range(4)]
    rows += [(4, None, None), (5, "x", ""), (6, "https://shop.example.com/6", "<p>only this")]
    got = {r.page_id: r.text for r in extraction.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "Title 2 Fish & chips twice 2. " + "word " * 30 + "a b"
    assert got[4] == got[5] == "" and got[6] == "only this"


def page_texts(spark, *bodies):
    rows = [(i, f"https://shop.example.com/{i}", f"<html><body>{b}</body></html>") for i, b in enumerate(bodies)]
    got = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in got.orderBy("page_id").collect()]


@pytest.mark.parametrize("root", ["article", "main", "div"])
def test_page_text_keeps_title_and_intro_outside_the_body_div(spark, root):
    page = (f"<nav>Home</nav><{root}><div><h1>Title</h1></div><p>Intro.</p><div class=body><p>{'word ' * 60}</p></div>"
            f"<p>End.</p></{root}><footer>(c)</footer>")
    assert page_texts(spark, page, page) == ["Title Intro. " + "word " * 60 + "End."] * 2
    header = page.replace("<div><h1>Title</h1></div>", "<header><h1>Title</h1></header>")
    assert root == "div" or page_texts(spark, header)[0].startswith("Title Intro.")


def test_page_text_keeps_what_only_resembles_furniture(spark):
    text = "word " * 40
    parts = ("<h1 id=search>Search</h1><h2 id='search-methods'>Methods</h2><section id='related-work'><p>Others.</p></section>"
             f"<p>{text}</p>")
    dropped = "<div class='site-footer'>(c)</div><div class='nav-menu'>Home</div><ul id=menu><li>Shop</ul><div id=comments>Nice!</div>"
    want = "Search Methods Others. " + text.strip()
    got = page_texts(spark, f"<div class='content has-sidebar'>{parts}</div>{dropped}",
                     f"<div class='widget'>{parts}{dropped}</div>", f"<article>{parts}{dropped}</article>")
    assert got == [want] * 3


def test_rules_from_labels_keep_good_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = quality_rules.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    good = got.where("quality = 1 AND NOT base_failed").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    bad = got.where("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert good > 0.99 and bad < 0.05


def test_frequent_words_fit_and_leave_out_none_more_frequent(spark):
    counts = [1000 - i // 3 for i in range(600)] + [1] * 400
    table = spark.createDataFrame(list(enumerate(counts)), "word long, n long").repartition(7)
    top = language_model.frequent_words(table, 300)
    assert 250 < len(top) <= 300 and top["word"].tolist() == list(range(len(top)))
    assert len(language_model.frequent_words(table, 1000)) == 1000
    assert language_model.frequent_words(table.where("n = 1"), 399).empty
