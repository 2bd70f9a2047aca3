"""Typing and repair rules of the feed text (values made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stratum.functions import parsing as P
from stratum.functions.text import alnum_code, clean_id, is_missing


@pytest.fixture(scope="module")
def one(spark):
    def run(expr, value, dtype="string"):
        df = spark.createDataFrame([(value,)], f"x {dtype}")
        return df.select(expr("x").alias("y")).first().y
    return run


@pytest.mark.parametrize("text,expected", [("7", 7), ("+7", 7), ("-1", -1), (" 3", None), ("2.0", None),
                                           ("n/a", None), ("2147483648", None), (None, None)])
def test_strict_int(one, text, expected):
    assert one(P.strict_int, text) == expected


@pytest.mark.parametrize("text,expected", [("19.99", 19.99), ("$3", None), ("19,99", None), ("1.", 1.0),
                                           (".5", 0.5), (" 1.5", None), ("1e5", None)])
def test_strict_float(one, text, expected):
    got = one(P.strict_float, text)
    assert (got is None and expected is None) or abs(got - expected) < 1e-5


@pytest.mark.parametrize("text,expected", [(" 3", 3), ("2.0", 2), ("4.5", None), ("n/a", None), ("-1", -1)])
def test_quantity(one, text, expected):
    assert one(P.quantity, text) == expected


@pytest.mark.parametrize("text,expected", [("$19.99", Decimal("19.99")), ("19,99", Decimal("19.99")),
                                           (" 7 ", Decimal("7.00")), ("abc", None)])
def test_money(one, text, expected):
    assert one(P.money, text) == expected


@pytest.mark.parametrize("text,expected", [("15%", Decimal("15.00")), ("15", Decimal("15.00")), (None, Decimal("0.00")),
                                           ("x%", None)])
def test_percent(one, text, expected):
    assert one(P.percent, text) == expected


@pytest.mark.parametrize("text,expected", [("350g", 350.0), ("350 g", 350.0), ("350", 350.0), ("0.35kg", 350.0),
                                           ("350 lb", None), (None, None)])
def test_weight(one, text, expected):
    assert one(P.weight_grams, text) == expected


def test_dates_must_be_real_days(one):
    assert one(P.iso_date, "2025-02-31") is None
    assert str(one(P.day_first_date, "29-02-2024")) == "2024-02-29"
    assert one(P.day_first_date, "31-02-2025") is None
    assert str(one(P.order_timestamp, "2024-01-02T03:04:05")) == "2024-01-02 03:04:05"


def test_codes_and_missing(one):
    assert one(alnum_code, " abc1@ ") == "ABC1"
    assert one(alnum_code, "@*") is None
    assert one(clean_id, " cu01 ") == "CU01"
    assert one(is_missing, "  \t") is True
    assert one(is_missing, " x ") is False


def test_order_timestamp_ignores_session_time_zone(spark, one):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        # 02:30 does not exist on that day in this zone; the zone-free value keeps it.
        assert str(one(P.order_timestamp, "2024-03-10 02:30:00")) == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert one(P.order_timestamp, "2024-01-01 24:00:00") is None
    assert one(P.order_timestamp, "2024-01-01 10:00:60") is None
