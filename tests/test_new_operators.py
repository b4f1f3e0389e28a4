"""Pair counts, table differences, running totals and search paths against brute force on small made-up rows."""

import datetime as dt
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from marketlens.operators.changes import table_changes
from marketlens.operators.pairs import count_pairs
from marketlens.operators.relational import first_per_key
from marketlens.plans import order_book, search_habits


@pytest.mark.parametrize("block", [3, 1000])
def test_pairs_with_a_basket_that_holds_a_tenth_of_all_rows(spark, block):
    rng = np.random.default_rng(3)
    rows = [(int(b), int(i)) for b, i in zip(rng.integers(1, 60, 900), rng.integers(0, 40, 900))]
    rows += [(0, i) for i in range(100)] + [(None, 1), (None, 2), (5, None), rows[0]]
    baskets = {}
    for basket, item in rows:
        if basket is not None and item is not None:
            baskets.setdefault(basket, set()).add(item)
    wanted = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    got = count_pairs(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", block).collect()
    assert {(r.a, r.b): r.baskets for r in got} == wanted
    assert len(got) == len(wanted)


def test_table_changes_with_null_keys(spark):
    schema = "k string, part int, x int, y string, old string"
    old = {("a", 1): (1, "u"), ("a", None): (1, None), (None, 1): (2, "v"), (None, None): (3, "w"), ("b", 2): (None, None)}
    new = {("a", 1): (1, "u"), ("a", None): (None, "z"), (None, 2): (2, "v"), (None, None): (3, "q"), ("b", 2): (None, None),
           ("c", 1): (None, None)}
    frames = [spark.createDataFrame([(*k, *v, "same") for k, v in rows.items()], schema) for rows in (old, new)]
    got = {(r.k, r.part): (r.change, r.changed_columns, r.old and (r.old.x, r.old.y), r.new and (r.new.x, r.new.y))
           for r in table_changes(*frames, ["k", "part"], ["x", "y"]).collect()}
    wanted = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a != b:
            names = ",".join(n for n, p, q in zip("xy", a, b) if p != q) if a and b else None
            wanted[key] = ("changed" if a and b else "removed" if a else "added", names, a, b)
    assert got == wanted
    assert table_changes(frames[0], frames[0], ["k", "part"], ["x", "y"]).count() == 0
    assert {r.change for r in table_changes(frames[0].limit(0), frames[1], ["k", "part"], ["x"]).collect()} == {"added"}


def test_orders_in_transit_per_day(spark):
    day = lambda d, h=0: dt.datetime(2024, 3, d, h)
    orders = [(day(1, 5), day(1, 9), 10, "Approved"), (day(1, 23), day(2), 20, "Approved"), (day(2), None, 30, "Approved"),
              (day(5), day(4), 99, "Approved"), (day(4), day(7), None, "Approved"), (day(3), day(9), 99, "Cancel")]
    table = spark.createDataFrame(orders, "order_date timestamp_ntz, shipment_date timestamp_ntz, order_amount int, order_status string")
    got = [(r.day.day, *r[1:]) for r in order_book.in_transit_per_day(table).orderBy("day").collect()]
    assert got == [(1, 2, 1, 1, 20), (2, 1, 1, 1, 30), (3, 0, 0, 1, 30), (4, 1, 0, 2, 30), (5, 0, 0, 2, 30), (6, 0, 0, 2, 30),
                   (7, 0, 1, 1, 30)]
    assert order_book.in_transit_per_day(table.limit(0)).count() == 0


def searches(spark, texts, minutes=25):
    """One user's searches, so far apart that a path crosses several hours."""
    start = dt.datetime(2024, 3, 1, 0, 50)
    rows = [(i, 2024, 3, 1, 7, start + dt.timedelta(minutes=minutes * i), "Web", 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "searchid long, year int, month int, day int, userid long, "
                                 "ts timestamp_ntz, devicetype string, deviceid long, query string")


def test_paths_cross_hours_and_skip_repeats(spark):
    log = searches(spark, ["Hat", " hat ", None, "hat", "red hat", "", "  ", "HAT", "red hat", "hat", "\thats"], 70)
    got = [tuple(r) for r in search_habits.common_paths(log).collect()]
    assert got == [(1, "hat", "red hat", "hat", 2, 1), (2, "red hat", "hat", "\thats", 1, 1), (3, "red hat", "hat", "red hat", 1, 1)]
    assert search_habits.common_paths(log, k=1).count() == 1
    assert search_habits.common_paths(log.limit(0)).count() == 0


def test_paths_equal_brute_force_and_shuffle_the_log_once(spark):
    rng = np.random.default_rng(8)
    start, rows, wanted, users = dt.datetime(2024, 1, 1), [], Counter(), {}
    for user in range(60):
        minutes = np.sort(rng.integers(0, 24 * 60, rng.integers(1, 40)) if user % 2 else rng.integers(0, 240, 30))
        texts = rng.choice(["a", "b", "c", ""], len(minutes), p=[0.5, 0.3, 0.1, 0.1])
        rows += [(1000 * user + i, 2024, 1, 1, user // 2, start + dt.timedelta(minutes=int(m)), "Web", user, str(t))
                 for i, (m, t) in enumerate(zip(minutes, texts))]
        steps = [str(t) for t, _ in groupby(t for t in texts if t)]
        for path in zip(steps, steps[1:], steps[2:]):
            wanted[path] += 1
            users.setdefault(path, set()).add(user // 2)
    log = spark.createDataFrame(rows + rows[:50], "searchid long, year int, month int, day int, userid long, "
                                                  "ts timestamp_ntz, devicetype string, deviceid long, query string")
    paths = search_habits.common_paths(log)
    assert {tuple(r)[1:] for r in paths.collect()} == {(*p, n, len(users[p])) for p, n in wanted.items()}
    # The searches for paths within and across hours (reused), the borders of hours and two counts.
    plan = search_habits.common_paths(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 5
    # The borders travel with their place in the hour, without the time and number of the search.
    borders = next(after for line, after in pairwise(plan.splitlines())
                   if "Exchange hashpartitioning(_seq" in line and "_chunk" not in line)
    assert "_number" in borders and "searchid" not in borders and "ts#" not in borders


def test_words_are_counted_in_more_parts_for_a_larger_log(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [(i, i % 3, start + dt.timedelta(minutes=25 * i), ["Red hat", "hat HAT", None, "cap"][i % 4]) for i in range(24)]
    products = spark.createDataFrame([(1, "Red cap"), (2, "blue cap")], "product_id long, name string")
    for parts in (2, 5):
        log = spark.createDataFrame(spark.sparkContext.parallelize([*rows, rows[0]], parts),
                                    "searchid long, userid long, ts timestamp_ntz, query string")
        words = search_habits.compare_words(log, products)
        assert sorted(map(tuple, words.collect())) == [("blue", 0, 0, 1), ("cap", 6, 3, 2), ("hat", 12, 3, 0), ("red", 6, 3, 1)]
        assert f", {8 * parts}), REPARTITION_BY_NUM" in words._jdf.queryExecution().executedPlan().toString()


def test_next_texts_ignore_case_and_outer_spaces(spark):
    log = searches(spark, ["hat", "red hat", "HAT ", "Red Hat", "hat", "cap", "cap ", None, "hat", " "], 1)
    got = sorted(tuple(r) for r in search_habits.next_texts(search_habits.label_searches(log.selectExpr("*", "ts AS received_at"))).collect())
    assert got == [("hat", 1, "red hat", 2, 2 / 3), ("hat", 2, "cap", 1, 1 / 3), ("red hat", 1, "hat", 2, 1.0)]


def test_ranks_and_shares_of_next_texts_share_one_count(spark):
    log = searches(spark, ["hat", "red hat", "hat"], 1).selectExpr("*", "ts AS received_at")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows shared shuffles before the query runs
    try:
        plan = search_habits.next_texts(search_habits.label_searches(log))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Window [lead(") == 2  # within the hours and from hour to hour


def test_first_per_key_treats_nulls_like_drop_duplicates(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, 2, None), (None, 2, None), (1, 2, "b"), (3, None, None)]
    df = spark.createDataFrame(rows, "x int, y int, z string").coalesce(1)
    for keys in (["x", "y"], ["y"], ["x", "y", "z"]):
        assert Counter(first_per_key(df, keys).collect()) == Counter(df.dropDuplicates(keys).collect())


def test_every_cohort_starts_complete(spark, sf001):
    rows = search_habits.monthly_search_retention(spark, sf001).collect()
    first = [r for r in rows if r.months_later == 0]
    assert first and all(r.retained_share == 1 for r in first)
    assert sum(r.active_users for r in first) == search_habits.read_table(spark, sf001, "search_log").select("userid").distinct().count()
