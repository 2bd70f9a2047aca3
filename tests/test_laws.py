"""Laws the jobs promise, checked on the test tables and on perturbed copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum.plans import checks, customers, settlement
from stratum.plans import silver as S
from stratum.sinks.tables import Lakehouse
from tests.conftest import data_root

DATASETS = ["sf0.001", "odd"]


def raw(spark, dataset, table):
    return spark.read.parquet(f"{data_root(dataset)}/{table}.parquet")


@pytest.mark.parametrize("dataset", DATASETS)
def test_kept_and_rejected_keys_partition_raw_keys(spark, dataset):
    items = raw(spark, dataset, "raw_order_items")
    kept = {(r.order_id, r.item_seq) for r in S.clean_order_items(items).select("order_id", "item_seq").collect()}
    rej = {(r.order_id, r.item_seq) for r in S.order_item_rejects(items).select("order_id", "item_seq").collect()}
    keys = {(r.order_id, r.item_seq) for r in items.select("order_id", "item_seq").distinct().collect()}
    assert not (kept & rej) and kept | rej == keys


@pytest.mark.parametrize("dataset", DATASETS)
def test_every_landing_row_is_accounted_for(spark, dataset):
    rec = checks.load_reconciliation(spark, data_root(dataset)).collect()
    assert all(r.rows == r.copies + r.kept + r.rejected + r.superseded for r in rec)
    items = raw(spark, dataset, "raw_order_items")
    assert sum(r.kept for r in rec) == S.clean_order_items(items).count()
    assert sum(r.rejected for r in rec) == S.order_item_rejects(items).count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_current_history_equals_current_customers(spark, dataset):
    rc = raw(spark, dataset, "raw_customers")
    hist = customers.customer_history(rc).where("is_current").drop("valid_from", "valid_to", "is_current")
    cur = S.clean_customers(rc).drop("_source_file")
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, cur.select(*hist.columns).collect()))


def test_symbols_padding_and_case_do_not_split_brands(spark):
    rb = raw(spark, "sf0.001", "raw_brands")
    cat = S.clean_category(raw(spark, "sf0.001", "raw_category"))
    noisy = rb.withColumn("brand_code", F.concat(F.lit(" "), F.lower("brand_code"), F.lit("!")))
    a = {r.brand_code for r in S.clean_brands(rb, cat).collect()}
    b = {r.brand_code for r in S.clean_brands(noisy, cat).collect()}
    assert a == b


def test_case_and_padding_do_not_split_customers(spark):
    rc = raw(spark, "sf0.001", "raw_customers")
    noisy = rc.withColumn("customer_id", F.concat(F.lit("  "), F.lower("customer_id"), F.lit(" ")))
    a = S.clean_customers(rc).select("customer_id").collect()
    b = S.clean_customers(noisy).select("customer_id").collect()
    assert sorted(a) == sorted(b)


def test_silver_does_not_depend_on_row_order(spark):
    items = raw(spark, "odd", "raw_order_items")
    a = sorted(map(tuple, S.clean_order_items(items).collect()))
    b = sorted(map(tuple, S.clean_order_items(items.orderBy(F.rand(3)).repartition(7)).collect()))
    assert a == b


@pytest.mark.parametrize("dataset", DATASETS)
def test_history_merged_in_steps_equals_full_history(spark, dataset):
    from stratum.session import stable

    rc = raw(spark, dataset, "raw_customers")
    files = sorted(r.src_file for r in rc.select("src_file").distinct().collect())
    thirds = [files[: len(files) // 3], files[len(files) // 3: 2 * len(files) // 3], files[2 * len(files) // 3:]]
    hist = stable(customers.customer_history(rc.where(F.col("src_file").isin(thirds[0]))))
    for part in thirds[1:]:
        hist = stable(customers.merge_customer_history(hist, rc.where(F.col("src_file").isin(part))))
    full = customers.customer_history(rc)
    assert sorted(map(tuple, hist.select(*full.columns).collect())) == sorted(map(tuple, full.collect()))


@pytest.mark.parametrize("dataset", DATASETS)
def test_net_sales_and_customer_versions_cover_every_line(spark, dataset):
    root = data_root(dataset)
    lines = S.silver_lines_df(spark, root)
    months = settlement.net_sales_reporting_currency(spark, root).collect()
    assert sum(r.lines for r in months) == lines.count()
    assert all(r.net_amount == r.sales_amount - r.refund_amount for r in months)
    versions = settlement.with_customer_version(lines, customers.customer_history(raw(spark, dataset, "raw_customers")))
    assert versions.count() == lines.count()


def test_lines_take_the_customer_version_of_their_day(spark):
    history = spark.sql("""SELECT * FROM VALUES ('A', DATE'2024-02-01', 'DE', 'Germany', 'Bayern'), ('A', DATE'2024-05-01', 'FR', 'France', NULL)
                           AS t(customer_id, valid_from, country_code, country, state)""")
    lines = spark.sql("""SELECT * FROM VALUES (1L, 1, DATE'2024-01-31', 'A'), (2L, 1, DATE'2024-04-30', 'A'), (3L, 1, DATE'2024-05-01', 'A'),
                         (4L, 1, DATE'2024-05-01', 'B') AS t(order_id, item_seq, order_date, customer_id)""")
    got = {r.order_id: (r.version_match, r.country_code) for r in settlement.with_customer_version(lines, history).collect()}
    assert got == {1: ("first", "DE"), 2: ("valid", "DE"), 3: ("valid", "FR"), 4: ("none", None)}


def test_stored_history_takes_in_only_newer_extracts(spark):
    lake, raw_rows = Lakehouse(spark), raw(spark, "odd", "raw_customers")
    names = sorted(r.src_file for r in raw_rows.select("src_file").distinct().collect())
    before_last = raw_rows.where(F.col("src_file") < names[-1])
    customers.update_customer_history(lake, before_last, "shop")
    merged = rows_of(customers.update_customer_history(lake, raw_rows, "shop"))
    assert merged == rows_of(customers.customer_history(raw_rows))
    # Extracts merged before are not read again, and another feed starts its own history.
    assert rows_of(customers.update_customer_history(lake, raw_rows.where(F.col("src_file") == names[-1]), "shop")) == merged
    assert rows_of(customers.update_customer_history(lake, before_last, "other shop")) == rows_of(customers.customer_history(before_last))


def rows_of(df):
    return sorted(map(str, df.collect()))
