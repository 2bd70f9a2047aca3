"""Shared fixtures: one local Spark session, test-data folders and DuckDB views."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
RAW_TABLES = ["raw_brands", "raw_category", "raw_customers", "raw_dates", "raw_order_items", "raw_products",
              "raw_exchange_rates", "raw_order_headers", "raw_returns"]


def data_root(name: str) -> str:
    return str(DATA_DIR / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from stratum.session import build_session

    warehouse = tmp_path_factory.mktemp("warehouse")
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", "stratum-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(warehouse),
        "spark.checkpoint.dir": str(ckpt),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(root: str):
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.6g}") if math.isfinite(v) else v
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() or True else v
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", _norm(x) if x is not None else 0)
                 for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (Decimal, int)) and isinstance(b, (Decimal, int)) and not isinstance(a, bool):
        return Decimal(a) == Decimal(b)
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str]) -> None:
    """Order-insensitive comparison with float tolerance and exact decimals."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        ca, ce = Counter(map(_sort_key, a)), Counter(map(_sort_key, e))
        only_a = list((ca - ce).elements())[:5]
        only_e = list((ce - ca).elements())[:5]
        raise AssertionError(f"{len(bad)} rows differ in {columns}\nspark only: {only_a}\nreference only: {only_e}")
