"""CSV exports written and read as tables."""

import os

import pytest

from marketlens.operators.profiling import describe_numeric
from marketlens.sources.tables import SCHEMAS, read_csv, write_csv


def test_quoted_text_and_missing_numbers_survive(spark, tmp_dir):
    with open(f"{tmp_dir}/products.csv", "w", encoding="utf-8") as out:
        out.write('product_id,name,category,price\n'
                  '1,"Lamp, ""tall""",Home,10.50\n'
                  '2,Чайник,,\n'
                  '3,"",Home,4.25\n')
    products = read_csv(spark, f"{tmp_dir}/products.csv", SCHEMAS["products"])
    rows = {r.product_id: r for r in products.collect()}
    assert rows[1].name == 'Lamp, "tall"' and rows[2].name == "Чайник"
    assert rows[2].price is None and rows[2].category is None
    summary = describe_numeric(products.selectExpr("'all' AS g", "CAST(price AS DOUBLE) AS price"),
                               "price", ["g"]).first()
    assert summary["count"] == 2 and summary["mean"] == 7.375


def test_csv_round_trip_keeps_text(spark, tmp_dir):
    """Texts made up to hold everything that CSV treats specially."""
    texts = ["a,b", 'say "hi"', '"', "two\nlines", "win\r\ndows", "mac\rline", "  spaces  ", "\ttab\t", "NULL", "NA", "null", "\\", 'back\\"slash',
             "Ёлка", "😀", "#comment", ",", "''", "a\\nb", None, "", " ", "end\n", "x" * 50_000]
    rows = [(i, t, None if i % 3 else i / 7, f"{i}.50") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id long, text string, number double, price string").selectExpr(
        "id", "text", "number", "CAST(price AS decimal(18,2)) AS price")
    path = os.path.join(tmp_dir, "export")
    write_csv(table.union(table), path, rows_per_file=5)
    got = sorted((tuple(r) for r in read_csv(spark, path, table.schema).collect()), key=lambda r: r[0])
    wanted = [(i, t or None, n, p) for i, t, n, p in (tuple(r) for r in table.collect()) for _ in range(2)]
    assert got == wanted


def test_csv_with_a_wrong_type_fails(spark, tmp_dir):
    path = os.path.join(tmp_dir, "export")
    write_csv(spark.createDataFrame([("x",)], "n string"), path)
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        read_csv(spark, path, "n int").collect()
