import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlens.plans import search
from marketlens.sources.tables import SCHEMAS
from tests.oracle import assert_matches_sql, duck


def _log_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["search_log"])


def _ts(h, m, s=0, day=15):
    return dt.datetime(2024, 9, day, h, m, s)


def test_labels_of_two_short_sessions(spark):
    # Made-up searches of one Android and one Apple user.
    def row(searchid, user, device, at, text):
        return (searchid, 2024, 9, 15, user, at, device, user + 100, text, at)

    rows = [
        row(101, 21, "Android", _ts(8, 30), "winter boots for kids"),  # shorter after 90 s
        row(102, 21, "Android", _ts(8, 31, 30), "boots"),              # longer after 30 s
        row(103, 21, "Android", _ts(8, 32), "boots red"),              # the next is far away
        row(104, 21, "Android", _ts(9, 10), "lamp"),                   # the last one
        row(201, 22, "Apple", _ts(20, 0), "phone case"),               # shorter, but after 40 s
        row(202, 22, "Apple", _ts(20, 0, 40), "case"),                 # longer after 120 s
        row(203, 22, "Apple", _ts(20, 2, 40), "case blue"),
    ]
    labels = {r.searchid: r.is_final for r in search.label_searches(_log_rows(spark, rows)).collect()}
    assert labels == {101: 2, 102: 0, 103: 1, 104: 1, 201: 0, 202: 0, 203: 1}
    report = search.final_search_report_of(_log_rows(spark, rows))
    assert [r.searchid for r in report.collect()] == [101, 103, 104]


def test_label_edges(spark):
    # Made-up searches: exact 60 s and 180 s gaps, a NULL next text, midnight,
    # a copied row and equal timestamps broken by searchid.
    rows = [
        (10, 2024, 9, 15, 5, _ts(10, 0), "Web", 1, "long text", _ts(10, 0)),
        (11, 2024, 9, 15, 5, _ts(10, 1), "Web", 1, "short", _ts(10, 1)),      # gap 60 -> 0
        (12, 2024, 9, 15, 5, _ts(10, 4), "Web", 1, "tiny", _ts(10, 4)),       # gap 180 from 11
        (13, 2024, 9, 15, 5, _ts(10, 5), "Web", 1, None, _ts(10, 5)),
        (13, 2024, 9, 15, 5, _ts(10, 5), "Web", 1, None, _ts(10, 5)),         # copy
        (14, 2024, 9, 15, 5, _ts(23, 59, 50), "Web", 1, "abc", _ts(23, 59, 50)),
        (15, 2024, 9, 16, 5, _ts(0, 0, 5, day=16), "Web", 1, "a", _ts(0, 0, 5, day=16)),
        (16, None, 9, 16, 5, _ts(0, 0, 6, day=16), "Web", 1, "a", _ts(0, 0, 6, day=16)),
        (17, None, 9, 16, 5, _ts(0, 0, 6, day=16), "Web", 1, "ab", _ts(0, 0, 6, day=16)),
    ]
    out = {r.searchid: (r.is_final, r.next_query) for r in
           search.label_searches(_log_rows(spark, rows)).collect()}
    assert out[10] == (0, "short")      # shorter but gap not above 60
    assert out[11] == (2, "tiny")       # gap exactly 180 is not final; shorter after >60 s
    assert out[12] == (1, None)         # next text NULL -> final
    assert out[13] == (1, "abc")        # NULL text itself; next is far away
    assert out[14] == (1, None)         # a new calendar day ends the sequence
    assert out[15] == (1, None)
    assert out[16] == (0, "ab")         # NULL year groups with NULL year
    assert out[17] == (1, None)
    assert len(out) == 9 - 1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_labels_match_reference_sql(spark, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(search.final_search_labels(spark, data), data,
                       search.FINAL_SEARCH_LABELS_SQL)


def test_chunking_does_not_change_labels(spark, odd):
    log = spark.read.schema(SCHEMAS["search_log"]).parquet(f"{odd}/search_log.parquet")
    base = {r.searchid: (r.next_query, r.is_final) for r in search.label_searches(log).collect()}
    orig = search.hour_chunk
    try:
        # One-minute chunks put most sequences across many chunks.
        search.hour_chunk = lambda ts="ts": F.timestamp_diff(
            "MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
        fine = {r.searchid: (r.next_query, r.is_final) for r in search.label_searches(log).collect()}
    finally:
        search.hour_chunk = orig
    assert fine == base


@pytest.mark.parametrize("name", ["final_search_report", "daily_search_outcomes",
                                  "search_log_constraint_check", "search_duplicate_ids",
                                  "search_log_load", "search_session_lengths"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_search_jobs_match_sql(spark, name, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    sql = getattr(search, name.upper() + "_SQL")
    assert_matches_sql(getattr(search, name)(spark, data), data, sql,
                       ordered=(name == "final_search_report"))


def test_load_writes_tables_and_quarantine(spark, odd, tmp_dir):
    counts = search.load_search_log(spark, f"{odd}/search_log.parquet", tmp_dir)
    again = search.load_search_log(spark, f"{odd}/search_log.parquet", tmp_dir)
    assert counts == again
    raw = duck(odd).execute("SELECT count(*) FROM search_log").fetchall()[0][0]
    q = search.loaded_table(spark, tmp_dir, "quarantine")
    assert counts["rejected"] == q.count() > 0
    # Every input row is kept (once per searchid) or quarantined.
    distinct_kept = search.loaded_table(spark, tmp_dir, "search").count()
    assert distinct_kept == counts["accepted"]
    assert counts["accepted"] + counts["rejected"] <= raw
    rules = {r for row in q.select(F.explode("rules").alias("r")).collect() for r in row}
    assert rules <= set(search.RULES)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_frequent_queries_within_bounds(spark, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {r.query: r.approx_count for r in search.top_search_queries_approx(spark, data).collect()}
    con = duck(data)
    n = con.execute("SELECT count(query) FROM (SELECT DISTINCT ON (searchid) * FROM search_log)"
                    ).fetchall()[0][0]
    exact = dict(con.execute(
        "SELECT query, count(*) FROM (SELECT DISTINCT ON (searchid) * FROM search_log) "
        "WHERE query IS NOT NULL GROUP BY query").fetchall())
    for q, f in exact.items():
        if f >= 0.001 * n:
            assert q in got
    for q, est in got.items():
        assert exact[q] >= 0.0005 * n
        assert abs(est - exact[q]) <= 0.0005 * n


def test_daily_active_searchers_within_bounds(spark, sf001):
    got = {(r.year, r.month, r.day, r.devicetype): r.approx_users for r in
           search.daily_active_searchers_approx(spark, sf001).collect()}
    exact = {tuple(r[:4]): r[4] for r in duck(sf001).execute(
        "SELECT year, month, day, devicetype, count(DISTINCT userid) FROM search_log "
        "GROUP BY ALL").fetchall()}
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(got[k] - e) <= (2 if e < 100 else 0.02 * e)
