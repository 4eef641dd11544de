"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["bookings", "policy_holders", "policy_profiles", "game_titles", "student_records", "device_purchases",
          "store_orders", "order_lines", "bike_hours", "delivery_survey"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or the small odd-rows copy (``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TZ", "UTC")
    ckpt = tempfile.mkdtemp(prefix="tessera-test-ckpt-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-9):
    """Order-insensitive comparison of row lists with a float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def compare_with_sql(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9, abs_: float = 1e-9):
    actual = rows_of(spark_df.collect())
    expected = rows_of(con.execute(sql).fetchall())
    assert_same_rows(actual, expected, rel, abs_)
