"""Compare a Spark result with DuckDB running reference SQL on the same tables."""

import datetime
import decimal
import math
import os

import duckdb

from tests.conftest import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df):
    return [tuple(_cell(v) for v in r) for r in df.collect()]


def rows_of_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    return [tuple(_cell(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, ordered=False, rel=1e-6):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            assert _close(a, b, rel=rel), f"row {i} col {j}: {a!r} != {b!r}\n{g}\n{w}"


def assert_matches_sql(df, data_dir: str, sql: str, ordered=False, rel=1e-6):
    assert_same_rows(rows_of_spark(df), rows_of_sql(data_dir, sql), ordered=ordered, rel=rel)
