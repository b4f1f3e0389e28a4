import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import orders, search
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming import orders_feed, search_labels, shop_sales
from tests.oracle import assert_matches_sql, assert_same_rows, rows_of_spark


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stream_jobs_equal_batch(spark, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(orders_feed.orders_current_state_stream(spark, data), data,
                       orders.CURRENT_ORDERS_SQL)
    assert_matches_sql(shop_sales.shop_daily_sales_stream(spark, data), data,
                       shop_sales.SHOP_DAILY_SALES_STREAM_SQL)
    assert_matches_sql(search_labels.search_labels_stream(spark, data), data,
                       search.FINAL_SEARCH_LABELS_SQL)


def _write_parts(spark, rows_by_file, schema, folder, first=0):
    for i, rows in enumerate(rows_by_file[first:], start=first):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part{i:03d}")
    # Stream from the part folders in file order.
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .parquet(f"{folder}/part*"))


def _s(sid, minute, text, day=15):
    ts = dt.datetime(2024, 9, day, 10, minute)
    return (sid, 2024, 9, day, 1, ts, "Android", 7, text, ts + dt.timedelta(days=2))


def test_late_search_relabels_previous_row_and_restarts(spark, tmp_dir):
    # Made-up searches: row 3 arrives late, between rows 1 and 2, in a later file,
    # and a copy of row 1 arrives again in the last file.
    files = [[_s(1, 0, "long query text"), _s(2, 10, "x")],
             [_s(3, 2, "short")],
             [_s(1, 0, "long query text"), _s(4, 30, "y", day=16)]]
    src = _write_parts(spark, files[:2], SCHEMAS["search_log"], f"{tmp_dir}/in")
    store, labels, cp = f"{tmp_dir}/store", f"{tmp_dir}/labels", f"{tmp_dir}/cp"
    search_labels.start_search_label_stream(src, store, labels, cp).awaitTermination()
    first = {r.searchid: (r.next_query, r.is_final) for r in
             search_labels.read_labels(spark, labels).collect()}
    assert first[1] == ("short", 2)          # relabelled by the late row
    assert first[3] == ("x", 1)
    # Restart on the same checkpoint after a third file lands.
    src = _write_parts(spark, files, SCHEMAS["search_log"], f"{tmp_dir}/in", first=2)
    search_labels.start_search_label_stream(src, store, labels, cp).awaitTermination()
    got = search_labels.read_labels(spark, labels)
    assert got.count() == 4
    batch = search.label_searches(spark.createDataFrame(
        [r for f in files for r in f], SCHEMAS["search_log"]))
    assert_same_rows(rows_of_spark(got), rows_of_spark(batch))


def _o(oid, status, hour, amount=5):
    t = dt.datetime(2024, 1, 1)
    ship = t + dt.timedelta(days=2) if status == "Approved" else None
    return (oid, 9, 3, t, ship, amount, status, t + dt.timedelta(hours=hour))


def test_order_stream_ignores_late_versions_and_restarts(spark, tmp_dir):
    files = [[_o(1, "Pending", 1), _o(2, "Pending", 1)],
             [_o(1, "Approved", 3), _o(1, "Approved", 3)],
             [_o(1, "Pending", 2), _o(2, "Cancel", 4)]]
    table, cp = f"{tmp_dir}/orders", f"{tmp_dir}/cp"
    src = _write_parts(spark, files[:2], SCHEMAS["market_orders"], f"{tmp_dir}/in")
    orders_feed.start_current_orders_stream(src, table, cp).awaitTermination()
    src = _write_parts(spark, files, SCHEMAS["market_orders"], f"{tmp_dir}/in", first=2)
    orders_feed.start_current_orders_stream(src, table, cp).awaitTermination()
    state = {r.order_id: r.order_status for r in
             orders.read_current_orders(spark, table).collect()}
    assert state == {1: "Approved", 2: "Cancel"}


def test_daily_sales_stream_counts_late_lines_once(spark, tmp_dir):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    files = [[(d1, 1, 10, 2), (d2, 1, 11, 3)], [(d1, 1, 12, None)], [(d1, 2, 10, 4)]]
    table, cp = f"{tmp_dir}/daily", f"{tmp_dir}/cp"
    src = _write_parts(spark, files[:2], SCHEMAS["shop_sales"], f"{tmp_dir}/in")
    shop_sales.start_daily_sales_stream(src, table, cp).awaitTermination()
    src = _write_parts(spark, files, SCHEMAS["shop_sales"], f"{tmp_dir}/in", first=2)
    shop_sales.start_daily_sales_stream(src, table, cp).awaitTermination()
    got = {(r.date, r.shopnumber): (r.lines, r.units) for r in
           shop_sales.read_daily_sales(spark, table).collect()}
    assert got == {(d1, 1): (2, 2), (d2, 1): (1, 3), (d1, 2): (1, 4)}


def test_day_partitioned_label_stream_equals_batch(spark, tmp_dir):
    # Made-up searches on two days, a late row for the first day in the second file.
    files = [[_s(1, 0, "long query text"), _s(2, 10, "x"), _s(5, 0, "abc", day=16)],
             [_s(3, 2, "short"), _s(6, 5, "ab", day=16)]]
    src = _write_parts(spark, files, SCHEMAS["search_log"], f"{tmp_dir}/in")
    store, labels, cp = f"{tmp_dir}/store", f"{tmp_dir}/labels", f"{tmp_dir}/cp"
    search_labels.start_search_label_stream(src, store, labels, cp, period="day").awaitTermination()
    got = search_labels.read_labels(spark, labels)
    batch = search.label_searches(spark.createDataFrame(
        [r for f in files for r in f], SCHEMAS["search_log"]))
    assert_same_rows(rows_of_spark(got), rows_of_spark(batch))


def test_label_batch_reads_its_source_once_and_can_be_replayed(spark, tmp_dir):
    # Made-up searches, one pair without a year and one search without text.
    undated = [(sid, None, *_s(sid, minute, "pen", day=17)[2:]) for sid, minute in ((7, 0), (8, 1))]
    batches = [[_s(1, 0, "long query text"), _s(2, 10, "x"), undated[0]], [_s(3, 2, "short"), _s(4, 11, None), undated[1]]]
    store, labels, read = f"{tmp_dir}/store", f"{tmp_dir}/labels", spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    for batch_id in (0, 1, 1):
        rows = spark.sparkContext.parallelize(batches[batch_id], 2).map(counted)
        search_labels.relabel_batch(spark, spark.createDataFrame(rows, SCHEMAS["search_log"]), batch_id, store, labels)
    assert read.value == 9
    batch = search.label_searches(spark.createDataFrame(sum(batches, []), SCHEMAS["search_log"]))
    assert_same_rows(rows_of_spark(search_labels.read_labels(spark, labels)), rows_of_spark(batch))
