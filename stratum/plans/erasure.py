"""Erasing customers who have been inactive for a long time from every layer.

Customer rows are deleted; sales stay, as lines of an anonymous customer. The ids
of erased customers are kept only as digests, so that a later load of the same
feeds can leave them out again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.text import clean_id
from stratum.plans import gold as G
from stratum.plans import settlement
from stratum.plans import silver as S
from stratum.plans.bronze import BRONZE, load_bronze
from stratum.plans.customers import HISTORY_TABLE, customer_history
from stratum.session import stable
from stratum.sinks.tables import Lakehouse
from stratum.sources.feeds import CUSTOMERS, ORDER_ITEMS
from stratum.sources.readers import read_landed, read_raw

ANONYMOUS = "ERASED"
INACTIVE_DAYS = 365
ERASED_CUSTOMERS = "slv_erased_customers"
# Tables with one row or version per customer lose the rows of erased ones.
CUSTOMER_TABLES = [(BRONZE, CUSTOMERS.bronze_table), (S.SILVER, "slv_customers"), (S.SILVER, HISTORY_TABLE), (G.GOLD, "dim_customer")]
# Tables of sales keep their rows.
SALES_TABLES = [(BRONZE, ORDER_ITEMS.bronze_table), (S.SILVER, "slv_order_items"), (S.SILVER, "slv_order_headers"),
                (G.GOLD, "fact_order_items")]


def _key() -> F.Column:
    """What tells customers apart: a digest of the id, trimmed and in upper case. Null for no id and for the anonymous customer."""
    cleaned = clean_id("customer_id")
    return F.when(cleaned != ANONYMOUS, F.sha2(cleaned, 256))


def last_activity(lines: DataFrame, calendar: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_key, last_active, last_order) from orders on calendar days and from the months of customer extracts."""
    days = calendar.select(F.col("date").alias("day")).distinct()
    orders = (lines.select(_key().alias("customer_key"), F.col("order_date").alias("day"))
              .groupBy("customer_key", "day").agg(F.lit(True).alias("ordered")).join(F.broadcast(days), "day", "left_semi"))
    month = F.regexp_extract("_source_file", r"customers_([0-9]{4}-[0-9]{2})", 1)
    listed = customers.select(_key().alias("customer_key"), F.try_to_date(month, "yyyy-MM").alias("day"), F.lit(False).alias("ordered"))
    return (orders.select("customer_key", "day", "ordered").unionByName(listed).groupBy("customer_key")
            .agg(F.max("day").alias("last_active"), F.max(F.when(F.col("ordered"), F.col("day"))).alias("last_order")))


def without_customers(table: DataFrame, erased: DataFrame, *, keep_rows: bool) -> DataFrame:
    """``table`` without the rows of erased customers, or with those rows under the anonymous id."""
    keyed = table.withColumn("_key", _key())
    gone = erased.select(F.col("customer_key").alias("_key"))
    if not keep_rows:
        return keyed.join(gone, "_key", "left_anti").select(*table.columns)
    found = keyed.join(gone.withColumn("_gone", F.lit(True)), "_key", "left")
    return found.withColumn("customer_id", F.when(F.col("_gone"), F.lit(ANONYMOUS)).otherwise(F.col("customer_id"))).select(*table.columns)


def load_customer_feeds(spark: SparkSession, raw_root: str, lake: Lakehouse) -> None:
    """Load customers and order lines into bronze; customers erased before stay erased."""
    for spec in (CUSTOMERS, ORDER_ITEMS):
        rows = read_landed(spark, raw_root, spec)
        if lake.exists(S.SILVER, ERASED_CUSTOMERS):
            rows = without_customers(rows, lake.read(S.SILVER, ERASED_CUSTOMERS), keep_rows=spec is ORDER_ITEMS)
        load_bronze(rows, spec, lake)


def erase_inactive(lake: Lakehouse, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Erase customers last active more than ``inactive_days`` before the latest order, and report each table.

    Ids without any activity stay. The list of erased customers is written first: a run
    that stops between two tables is completed by the next one. Running it again changes nothing.
    An erased id stays erased, whatever arrives under it later.
    """
    activity = stable(last_activity(lake.read(S.SILVER, "slv_order_items"), lake.read(S.SILVER, "slv_date"),
                                    lake.read(BRONZE, CUSTOMERS.bronze_table)))
    as_of = activity.agg(F.max("last_order")).first()[0]
    inactive = activity.where(F.col("customer_key").isNotNull() & (F.col("last_active") < F.date_sub(F.lit(as_of).cast("date"), inactive_days)))
    erased = inactive.select("customer_key")
    if lake.exists(S.SILVER, ERASED_CUSTOMERS):
        erased = erased.union(lake.read(S.SILVER, ERASED_CUSTOMERS)).distinct()
    erased = lake.publish(erased, S.SILVER, ERASED_CUSTOMERS, merge_schema=False)
    counts = []
    for layer, name in CUSTOMER_TABLES + SALES_TABLES:
        before, keep_rows = lake.read(layer, name), (layer, name) in SALES_TABLES
        after = lake.publish(without_customers(before, erased, keep_rows=keep_rows), layer, name, merge_schema=False)
        rows, anonymous = F.count(F.lit(1)), F.count_if(F.col("customer_id") == ANONYMOUS)
        counts.append(before.agg(rows.alias("rows_before"), rows.alias("deleted_rows"), (-anonymous).alias("anonymised_rows"))
                      .withColumn("table_name", F.lit(name)))
        counts.append(after.agg(F.lit(0).cast("long").alias("rows_before"), (-rows).alias("deleted_rows"), anonymous.alias("anonymised_rows"))
                      .withColumn("table_name", F.lit(name)))
    return (reduce(DataFrame.unionByName, counts).groupBy("table_name")
            .agg(*[F.sum(c).alias(c) for c in ("rows_before", "deleted_rows", "anonymised_rows")]))


def build_customer_tables(spark: SparkSession, raw_root: str, lake: Lakehouse) -> None:
    """All tables that hold customer ids, and the calendar, from the landed feeds."""
    load_customer_feeds(spark, raw_root, lake)
    lines = lake.publish(S.silver_lines_df(spark, raw_root), S.SILVER, "slv_order_items", merge_schema=False)
    customers = lake.publish(S.silver_customers_df(spark, raw_root), S.SILVER, "slv_customers", merge_schema=False)
    for layer, name, rows in (
            (S.SILVER, "slv_date", S.silver_date_df(spark, raw_root)),
            (S.SILVER, HISTORY_TABLE, customer_history(read_raw(spark, raw_root, "raw_customers"))),
            (S.SILVER, "slv_order_headers", settlement.headers_df(spark, raw_root)),
            (G.GOLD, "dim_customer", G.build_dim_customer(customers)),
            (G.GOLD, "fact_order_items", G.build_fact_order_items(lines, G.dim_product_df(spark, raw_root)))):
        lake.publish(rows, layer, name, merge_schema=False)


def customer_data_erasure(spark: SparkSession, raw_root: str) -> DataFrame:
    """What erasing customers without activity for a year deletes and anonymises in each table.

    Works on a set of tables of its own, with nobody erased at first, so the
    tables of other jobs keep their customers.
    """
    lake = Lakehouse(spark, space="erasure_")
    lake.publish(spark.createDataFrame([], "customer_key string"), S.SILVER, ERASED_CUSTOMERS, merge_schema=False)
    build_customer_tables(spark, raw_root, lake)
    return erase_inactive(lake)
