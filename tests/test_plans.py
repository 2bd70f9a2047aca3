"""Physical plans: bronze loads do not shuffle, no job runs Python row by row,
filters and column selections reach the Parquet scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum.functions.parsing import MONEY_TEXT
from stratum.plans import checks, customers, gold, sales, silver
from stratum.session import stable
from stratum.sinks.tables import Lakehouse
from stratum.sources.feeds import ORDER_ITEMS
from stratum.sources.readers import read_landed
from tests.conftest import data_root


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_load_is_one_stage_without_shuffle(spark):
    plan = plan_of(read_landed(spark, data_root("sf0.001"), ORDER_ITEMS))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("job", [silver.silver_lines_df, gold.fact_df, sales.daily_sales_by_currency,
                                 customers.customer_first_last_order, checks.check_unique])
def test_no_python_evaluation(spark, job):
    plan = plan_of(job(spark, data_root("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_month_read_scans_one_partition(spark):
    df = gold.partition_pruned_read(spark, data_root("sf0.001"))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(order_year" in plan or "order_year" in plan.split("PartitionFilters")[1][:300]


def test_scans_read_only_needed_columns(spark):
    lines = silver.silver_lines_df(spark, data_root("sf0.001")).select("order_id", "customer_id")
    plan = plan_of(lines.groupBy("customer_id").count())
    scan = plan[plan.index("ReadSchema"):][:400]
    assert "coupon_code" not in scan and "channel" not in scan


def test_published_month_filter_prunes(spark):
    lake = Lakehouse(spark)
    gold.write_partitioned_fact(spark, data_root("sf0.001"), lake)
    plan = plan_of(gold.read_month(lake, "2025-11"))
    assert "PartitionFilters" in plan and "order_month" in plan


def test_analyses_without_product_columns_do_not_read_products(spark):
    from stratum.plans import customers, sales

    for job in (sales.daily_sales_by_currency, sales.order_value_percentiles, customers.customer_rfm, sales.coupon_usage_summary):
        assert "raw_products" not in "".join(job(spark, data_root("sf0.001")).inputFiles()), job.__name__


def test_amounts_that_do_not_fit_keep_their_line(spark):
    from stratum.plans.gold import money

    rows = spark.createDataFrame([(1, "12.345"), (2, "99999999999999999999")], "id int, x string")
    got = {r.id: r.m for r in rows.select("id", money(F.col("x").cast("decimal(38,3)")).alias("m")).collect()}
    assert float(got[1]) == 12.35 and got[2] is None


def test_orders_are_added_up_without_a_second_shuffle(spark):
    plan = plan_of(gold.fact_orders_df(spark, data_root("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_each_cell_is_parsed_once(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = plan_of(gold.priced_lines_df(spark, data_root("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count(MONEY_TEXT) == 1


def test_stored_frames_are_small(spark):
    from pathlib import Path

    rows = stable(spark.range(100_000).select("id", F.lit("the same text in every row").alias("text")))
    assert rows.count() == 100_000
    assert sum(Path(f.removeprefix("file:")).stat().st_size for f in (x.replace("///", "/") for x in rows.inputFiles())) < 2_000_000
