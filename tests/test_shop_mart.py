"""Quarantine of the sales mart, and the accuracy of the demand forecast."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.plans import shop_mart
from marketlens.sources.tables import SCHEMAS, read_table
from tests.oracle import rows_of_sql

DAY = dt.date(2024, 3, 1)

# The shop's mean on the same weekday over the 56 days before the test, per test day.
PLAIN_GUESS_SQL = """
WITH e AS (SELECT max(date) AS last FROM shop_sales),
d AS (SELECT shopnumber, date, coalesce(sum(qty), 0) AS units FROM shop_sales GROUP BY 1, 2),
t AS (SELECT DISTINCT shopnumber, CAST(last - i AS DATE) AS day, CAST(last AS DATE) AS last
      FROM shop_sales, e, (SELECT unnest(range(28))::INTEGER AS i))
SELECT shopnumber, day, coalesce((SELECT units FROM d WHERE d.shopnumber = t.shopnumber AND date = day), 0)::BIGINT AS units,
  coalesce((SELECT sum(units) FROM d WHERE d.shopnumber = t.shopnumber AND date BETWEEN last - 83 AND last - 28
            AND dayofweek(date) = dayofweek(day)), 0)::DOUBLE / 8 AS guess
FROM t
"""


def test_every_line_is_loaded_or_quarantined_with_its_rules(spark, tmp_dir):
    sales = [(DAY, 1, 10, 2), (DAY, 1, 10, 2), (DAY, 1, 10, None), (DAY, 1, 11, 1), (DAY, 1, 12, 1), (DAY, 2, 13, None),
             (DAY, 3, 10, 1)]
    products = [(10, "a", "TOYS", Decimal("1.50")), (10, "a", "TOYS", Decimal("1.50")), (11, "b", "X", None),
                (12, "c", "X", Decimal(1)), (12, "c", "Y", Decimal(1))]
    shops = [(1, "Юг", "s"), (3, "A", "s"), (3, "A", "t")]
    tables = [spark.createDataFrame(rows, SCHEMAS[name]) for rows, name in
              ((sales, "shop_sales"), (shops, "shops"), (products, "products"))]
    for _ in range(2):  # the second load replaces the first
        assert shop_mart.load_sales_mart(*tables, tmp_dir) == {"loaded": 2, "quarantined": 5}
    mart = spark.read.parquet(f"{tmp_dir}/sales_mart").collect()
    assert [tuple(r) for r in mart] == [(DAY, 1, "юг", "toys", 2, 4, Decimal("6.00"))]
    broken = spark.read.parquet(f"{tmp_dir}/sales_quarantine").collect()
    assert sorted((r.shopnumber, r.id_good, *r.rules) for r in broken) == [
        (1, 10, "qty_missing"), (1, 11, "price_missing"), (1, 12, "good_ambiguous"),
        (2, 13, "qty_missing", "good_unknown", "shop_unknown"), (3, 10, "shop_ambiguous")]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_forecast_beats_the_mean_of_the_weekday(spark, which):
    data = os.path.join(os.environ["TEST_DATA_DIR"], which)
    sales = read_table(spark, data, "shop_sales")
    rows = shop_mart.demand_forecast(sales).collect()
    shops = sales.select("shopnumber").distinct().count()
    assert len(rows) == len({(r.shopnumber, r.day) for r in rows}) == 56 * shops
    test = {(r.shopnumber, r.day.isoformat()): r for r in rows if r.units is not None}
    plain = rows_of_sql(data, PLAIN_GUESS_SQL)
    assert len(test) == len(plain) == 28 * shops
    assert all(test[s, d].units == units for s, d, units, _ in plain)
    error = sum((r.forecast - r.units) ** 2 for r in test.values())
    assert error <= sum((guess - units) ** 2 for _, _, units, guess in plain)
    # Quantities of the test days never change their forecasts.
    last = max(r.day for r in test.values())
    other = sales.withColumn("qty", F.when(F.col("date") > last - dt.timedelta(28), 9).otherwise(F.col("qty")))
    assert all(r.forecast == test[r.shopnumber, r.day.isoformat()].forecast
               for r in shop_mart.demand_forecast(other).where("units IS NOT NULL").collect())


def test_forecast_of_short_and_empty_tables(spark):
    # One shop sells 7 units every Monday, for nine weeks; another opened on the last day.
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(7 * i), 1, 5, 7) for i in range(9)] + [(dt.date(2024, 2, 26), 2, 5, 3)]
    got = shop_mart.demand_forecast(spark.createDataFrame(rows, SCHEMAS["shop_sales"])).collect()
    assert {r.forecast for r in got if r.shopnumber == 1 and r.units is None} == {0.0, 7.0}
    assert all(r.forecast == 0 for r in got if r.shopnumber == 2 and r.units is not None)
    one_day = shop_mart.demand_forecast(spark.createDataFrame(rows[:1], SCHEMAS["shop_sales"])).collect()
    assert len(one_day) == 56 and all(r.forecast is not None for r in one_day)
    assert shop_mart.demand_forecast(spark.createDataFrame([], SCHEMAS["shop_sales"])).count() == 0
