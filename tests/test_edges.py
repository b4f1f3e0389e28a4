"""Small made-up tables that pin down boundary rules of the reports."""

import datetime as dt
from decimal import Decimal

from marketlens.plans import films, orders, sellers, shoppers, shops, staff
from marketlens.sources.tables import SCHEMAS


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_age_band_boundaries(spark):
    rows = [(i, "n", "Male", age, "x", "C") for i, age in enumerate([20, 21, 49, 50, None])]
    got = {(r.age_band, r.buyers) for r in
           shoppers.buyers_by_age_band_of(_df(spark, "shoppers", rows)).collect()}
    assert got == {("young", 1), ("adult", 2), ("old", 2)}


def test_keyword_price_rounding_and_matching(spark):
    # Made-up products: averages of 0.5, 1.005 and above 10,000; "Chair" matches "hair".
    rows = [(1, "Chair", "a", Decimal("0.50")), (2, "HOME lamp", "b", Decimal("1.00")),
            (3, "home", "b", Decimal("1.01")), (4, "big home", "c", Decimal("12345.67")),
            (5, None, "a", Decimal("9.99")), (6, "table", "a", Decimal("7.00")),
            (7, "hair dryer", "d", None)]
    got = {r.category: r.avg_price for r in
           shoppers.keyword_average_price_of(_df(spark, "products", rows)).collect()}
    assert got == {"a": "0.50", "b": "1.01", "c": "12345.67", "d": None}


def test_seller_segment_boundaries(spark):
    d = dt.date(2024, 1, 1)
    rows = [(1, "Toys", d, d, Decimal("25000.00"), 5, 1), (1, "Books", d, d, Decimal("25000.00"), 3, 2),
            (2, "Toys", d, d, Decimal("20000.00"), 4, 3), (2, "Books", d, d, None, None, 9),
            (3, "Toys", d, d, Decimal("1.00"), 1, 1), (3, "Bedding", d, d, Decimal("1.00"), 1, 1)]
    got = {r.seller_id: r.segment for r in
           sellers.segments(_df(spark, "sellers", rows)).collect()}
    assert got == {1: "rich", 2: "poor"}
    tenure = sellers.poor_tenure(_df(spark, "sellers", rows), as_of=dt.date(2024, 1, 31)).collect()
    assert [(r.seller_id, r.months, r.delivery_spread) for r in tenure] == [(2, 1, 8)]


def test_category_pair_counts_rows(spark):
    d = dt.date(2023, 1, 1)
    rows = [(1, "Toys", d, d, Decimal("80000.00"), 5, 1), (1, "Toys", d, d, Decimal("1.00"), 5, 1),
            (2, "b", d, d, Decimal("40000.00"), 5, 1), (2, "a", d, d, Decimal("35000.00"), 5, 1)]
    got = {r.seller_id: r.category_pair for r in
           sellers.category_pairs(_df(spark, "sellers", rows)).collect()}
    assert got == {1: "Toys", 2: "a - b"}


def _order(oid, cust, status, days, amount, pid=1):
    t = dt.datetime(2024, 5, 1)
    ship = None if days is None else t + dt.timedelta(days=days)
    return (oid, cust, pid, t, ship, amount, status, t)


def test_problem_orders_null_customer_rows(spark):
    five = 5  # exactly five days is not late; five days and a second is
    rows = [_order(1, 7, "Approved", five, 10), _order(2, 7, "Cancel", None, 20),
            (3, 7, 1, dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 6, 0, 0, 1), 40, "Approved",
             dt.datetime(2024, 5, 1)),
            _order(4, None, "Cancel", None, 5), _order(5, None, "Approved", 9, 6)]
    names = spark.createDataFrame([(7, "Ann")], "customer_id bigint, name string")
    got = sorted((r.customer_id or 0, r.name, r.late, r.cancelled, r.amount) for r in
                 orders.problem_customers(_df(spark, "market_orders", rows), names).collect())
    assert got == [(0, None, 0, 1, 5), (0, None, 1, 0, 6), (7, "Ann", 1, 1, 60)]


def test_category_report_unsold_category_ranks_first(spark):
    products = [(1, "p1", "A", Decimal("1")), (2, "p2", "A", Decimal("1")),
                (3, "p3", "B", Decimal("1")), (4, "p4", "C", Decimal("1"))]
    rows = [_order(1, 1, "Approved", 1, 10, pid=1), _order(2, 1, "Approved", 1, 10, pid=2),
            _order(3, 1, "Approved", 1, 20, pid=3)]
    got = {(r.category, r.best_category, r.top_product, r.category_amount) for r in
           orders.category_sales(_df(spark, "products", products),
                                 _df(spark, "market_orders", rows)).collect()}
    # C has no orders: its NULL amount ranks first, so C is the best category.
    assert got == {("A", "C", "p1", 20), ("B", "C", "p3", 20), ("C", "C", "p4", None)}


def test_earners_ties_and_nulls(spark):
    rows = [(1, "A", "X", 100, "I"), (2, "B", None, 100, "I"), (3, "C", "Z", 50, "I"),
            (4, "D", "W", None, "I"), (5, "E", "V", 70, None)]
    df = spark.createDataFrame(rows, SCHEMAS["staff_pay"])
    ties = staff.earners_all_ties(df, "max").collect()
    assert sorted((r.id, r.earner_name) for r in ties if r.id == 3) == [(3, "A X"), (3, "B ")]
    assert [r.earner_name for r in ties if r.id == 5] == [None]
    one = {r.id: r.earner_name for r in staff.earner_one(df, "max").collect()}
    assert one[1] == "D W" and one[5] == "E V"      # NULL salary ranks first
    low = {r.id: r.earner_name for r in staff.earner_one(df, "min").collect()}
    assert low[1] == "C Z"


def test_top_goods_cut_ties_and_nulls_first(spark):
    d = dt.date(2024, 1, 1)
    rows = [(d, 1, 10, 5), (d, 1, 11, 5), (d, 1, 12, 5), (d, 1, 13, 5), (d, 1, 14, None)]
    got = sorted(r.id_good for r in shops.top_goods(_df(spark, "shop_sales", rows)).collect())
    assert got == [10, 11, 14]


def test_word_labels_last_rule_wins(spark):
    # Made-up exclamations built from the rule stems.
    words = ["heckblast", "dang-crud", "golly gee", "gollygee", "Blast", "GOSH", "héck", "ok"]
    rows = [("m", "word", w, float(i)) for i, w in enumerate(words)]
    got = {r.word: r.label for r in
           films.label_words(_df(spark, "film_events", rows)).collect()}
    assert got == {"heckblast": "heck", "dang-crud": "crud", "golly gee": "gosh",
                   "gollygee": "others", "Blast": "others", "GOSH": "others",
                   "héck": "others", "ok": "others"}


def test_death_ratio_missing_type(spark):
    rows = [("a", "death", None, 1.0), ("b", "word", "x", 1.0), ("b", "death", None, 2.0),
            ("b", "word", "y", 3.0)]
    got = {r.movie: (r.words, r.deaths, r.ratio) for r in
           films.death_ratio(_df(spark, "film_events", rows)).collect()}
    assert got["a"] == (None, 1, 0.0)
    assert got["b"][0:2] == (2, 1) and abs(got["b"][2] - 1 / 3) < 1e-12


def test_word_gaps_ties_at_first_time(spark):
    rows = [("m", "word", "b", 1.0), ("m", "word", "a", 1.0), ("m", "word", "c", 2.5),
            ("m", "death", None, 0.5)]
    got = sorted((r.word, r.prev_time, r.gap) for r in
                 films.word_gaps(_df(spark, "film_events", rows)).collect())
    assert got == [("a", 0.0, 1.0), ("b", 0.0, 1.0), ("c", 1.0, 1.5)]


def test_categorical_profile_keeps_empty_columns(spark):
    from marketlens.operators.profiling import describe_categorical
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None)],
                               "x string, y string")
    got = {r.column_name: (r.filled, r.distinct_values, r.top, r.top_count)
           for r in describe_categorical(df, ["x", "y"]).collect()}
    assert got == {"x": (4, 2, "a", 2), "y": (0, 0, None, 0)}


def test_check_constraints_null_passes(spark):
    from pyspark.sql import functions as F

    from marketlens.operators.quality import check_constraints
    df = spark.createDataFrame([(1, 5), (1, None), (None, 50), (None, 7)], "k int, v int")
    got = {r.rule: r.violations for r in check_constraints(
        df, unique={"k_unique": ["k"]}, not_null={"v_not_null": "v"},
        checks={"v_small": F.col("v") < 10}).collect()}
    assert got == {"k_unique": 2, "v_not_null": 1, "v_small": 1}


def test_ranks_match_brute_force_under_skew(spark):
    import random

    from marketlens.operators.ranks import exact_quantiles, value_counts_with_offsets
    rnd = random.Random(7)
    # Made-up values: many ties, a dense cluster and far outliers, in two groups.
    rows = [("a", float(rnd.choice([1, 1, 1, 2, 3]))) for _ in range(300)]
    rows += [("a", 1e9), ("a", -5e8)]
    rows += [("b", rnd.gauss(0, 1)) for _ in range(200)] + [("b", None), ("c", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r.g, r.x): (r.t, r.before) for r in
           value_counts_with_offsets(df, ["g"], "x", buckets=4, fine_bins=16).collect()}
    for g in ("a", "b", "c"):
        xs = sorted(v for k, v in rows if k == g and v is not None)
        for v in set(xs):
            assert got[(g, v)] == (xs.count(v), sum(1 for y in xs if y < v))
    q = {r.g: r for r in exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75],
                                         ["q25", "q50", "q75"], buckets=4).collect()}
    for g in ("a", "b", "c"):
        xs = sorted(v for k, v in rows if k == g and v is not None)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            pos = (len(xs) - 1) * p
            lo = int(pos)
            hi = min(lo + 1, len(xs) - 1)
            want = xs[lo] + (pos - lo) * (xs[hi] - xs[lo])
            assert abs(getattr(q[g], name) - want) <= 1e-9 * max(1.0, abs(want))
