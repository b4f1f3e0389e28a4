import datetime as dt
import os

import pytest

from marketlens.plans import orders
from marketlens.sources.tables import SCHEMAS
from tests.oracle import assert_matches_sql, rows_of_spark

NAMES = ["longest_wait_customers", "most_active_customers", "problem_orders",
         "category_sales_report", "order_wait_by_status", "order_feed_quality"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_order_reports_match_sql(spark, name, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(getattr(orders, name)(spark, data), data,
                       getattr(orders, name.upper() + "_SQL"))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_current_state_matches_sql(spark, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_matches_sql(orders.orders_current_state(spark, data), data, orders.CURRENT_ORDERS_SQL)


def _v(oid, status, updated, amount=10, customer=1):
    t = dt.datetime(2024, 1, 1)
    return (oid, customer, 7, t, None if status != "Approved" else t + dt.timedelta(days=1),
            amount, status, t + dt.timedelta(hours=updated))


def test_upsert_ignores_late_older_versions_and_reruns(spark, tmp_dir):
    table = f"{tmp_dir}/orders"
    first = spark.createDataFrame([_v(1, "Pending", 1), _v(2, "Pending", 1)],
                                  SCHEMAS["market_orders"])
    orders.upsert_current_orders(first, table, 0)
    newer = spark.createDataFrame([_v(1, "Approved", 2), _v(1, "Approved", 2)],
                                  SCHEMAS["market_orders"])
    orders.upsert_current_orders(newer, table, 1)
    # An older version arriving late, and a tie on updated_at won by status.
    late = spark.createDataFrame([_v(1, "Pending", 0), _v(2, "Cancel", 1)],
                                 SCHEMAS["market_orders"])
    orders.upsert_current_orders(late, table, 2)
    state = {r.order_id: r.order_status for r in orders.read_current_orders(spark, table).collect()}
    assert state == {1: "Approved", 2: "Pending"}
    before = sorted(rows_of_spark(orders.read_current_orders(spark, table)))
    for batch in (2, 3):  # the same batch again, and its rows as a batch of their own
        orders.upsert_current_orders(late, table, batch)
    assert sorted(rows_of_spark(orders.read_current_orders(spark, table))) == before
