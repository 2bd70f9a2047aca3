"""Erased customers are gone from every table, their sales stay, and loading the feeds again does not bring them back."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratum.plans import erasure as E
from stratum.sinks.tables import Lakehouse
from tests.conftest import data_root


def sales(fact):
    return {tuple(r) for r in fact.groupBy("order_date", "category_code", "currency").agg(F.count(F.lit(1)), F.sum("total_amount")).collect()}


def test_erasure_keeps_sales_and_lasts(spark):
    root, lake = data_root("sf0.001"), Lakehouse(spark, space="erasure_test_")
    E.build_customer_tables(spark, root, lake)
    before = sales(lake.read("gold", "fact_order_items"))
    # A short span, so that a small table has inactive customers too.
    report = {r.table_name: r for r in E.erase_inactive(lake, inactive_days=30).collect()}
    assert len(report) == 8 and report["slv_customers"].deleted_rows > 0 and report["fact_order_items"].anonymised_rows > 0
    assert sales(lake.read("gold", "fact_order_items")) == before
    E.load_customer_feeds(spark, root, lake)
    again = E.erase_inactive(lake, inactive_days=30).collect()
    assert all(r.deleted_rows == r.anonymised_rows == 0 for r in again)
    assert {r.table_name: r.rows_before for r in again} == {t: r.rows_before - r.deleted_rows for t, r in report.items()}
