"""Bronze layer: load each feed as received, with declared types and lineage.

A bronze load never filters, trims, deduplicates or repairs: every landed row
becomes one table row, and numbers that do not parse become null. Each run
replaces the table (reruns never accumulate) and merges new columns into the
table schema. The scan, typing, lineage and write form one stage with no
shuffle, so a load scales with the number of files.
"""

from __future__ import annotations

import logging
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sinks.tables import Lakehouse
from stratum.sources.feeds import (ALL_FEEDS, BRANDS, CATEGORY, CUSTOMERS, DATE, LINEAGE_COLUMNS, ORDER_ITEMS,
                                   PRODUCTS, FeedSpec)
from stratum.sources.readers import read_csv_feed, read_landed, read_raw

log = logging.getLogger(__name__)

BRONZE = "bronze"


def preview(df: DataFrame, n: int = 5) -> list:
    """Up to ``n`` unordered rows of a frame, for a quick look at a load."""
    return df.limit(n).collect() if n > 0 else []


def load_bronze(df: DataFrame, spec: FeedSpec, lake: Lakehouse, *, preview_rows: int = 5) -> DataFrame:
    """Publish a typed feed frame as the feed's bronze table and return the table."""
    rows = preview(df, preview_rows)
    if rows:
        log.info("preview of %s: %s", spec.bronze_table, rows)
    return lake.publish(df, BRONZE, spec.bronze_table, merge_schema=True)


def load_feed(spark: SparkSession, raw_root: str, spec: FeedSpec, lake: Lakehouse | None = None,
              *, preview_rows: int = 5) -> DataFrame:
    """Load one feed from its landed-text table under ``raw_root``."""
    lake = lake or Lakehouse(spark)
    return load_bronze(read_landed(spark, raw_root, spec), spec, lake, preview_rows=preview_rows)


def load_feed_csv(spark: SparkSession, csv_root: str, spec: FeedSpec, lake: Lakehouse | None = None,
                  *, glob: str | None = None, preview_rows: int = 5, options: dict[str, str] | None = None) -> DataFrame:
    """Load one feed from its CSV files under ``csv_root`` (``glob`` overrides the pattern, ``options`` go to the CSV reader)."""
    lake = lake or Lakehouse(spark)
    df = read_csv_feed(spark, f"{csv_root.rstrip('/')}/{glob or spec.glob}", spec, options=options)
    return load_bronze(df, spec, lake, preview_rows=preview_rows)


# Quotes inside a quoted cell are doubled; a backslash is plain text.
DOUBLED_QUOTES = {"escape": '"'}


def path_below(source_file: F.Column, root: str) -> F.Column:
    """The part of a file's percent-encoded URI below ``root``, decoded."""
    folder = f"{urlsplit(root).path.rstrip('/')}/"
    path = F.url_decode(F.replace(source_file, F.lit("+"), F.lit("%2B")))  # a plus in a path is no space
    return F.substring(path, F.locate(folder, path) + len(folder), F.length(path))


def load_all_csv(spark: SparkSession, csv_root: str, lake: Lakehouse | None = None, *,
                 globs: dict[str, str] | None = None, preview_rows: int = 5) -> DataFrame:
    """Load all six feeds from CSV files below ``csv_root`` into their bronze tables, and return
    the rows of all of them in one frame.

    ``feed`` names the feed's landed table and ``src_file`` the file below the root; columns
    that a feed does not have are null. ``globs`` replaces the file patterns of feeds by name.
    """
    lake = lake or Lakehouse(spark)
    loaded = []
    for spec in ALL_FEEDS:
        table = load_feed_csv(spark, csv_root, spec, lake, glob=(globs or {}).get(spec.name), preview_rows=preview_rows,
                              options=DOUBLED_QUOTES)
        loaded.append(table.select(F.lit(spec.landed_table).alias("feed"), path_below(F.col("_source_file"), csv_root).alias("src_file"),
                                   *spec.columns, *LINEAGE_COLUMNS))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loaded)
    columns = dict.fromkeys(c for spec in ALL_FEEDS for c in spec.columns)
    return rows.select("feed", "src_file", *columns, *LINEAGE_COLUMNS)


def bronze_brands(spark: SparkSession, raw_root: str) -> DataFrame:
    return load_feed(spark, raw_root, BRANDS)


def bronze_category(spark: SparkSession, raw_root: str) -> DataFrame:
    return load_feed(spark, raw_root, CATEGORY)


def bronze_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    return load_feed(spark, raw_root, CUSTOMERS)


def bronze_date(spark: SparkSession, raw_root: str) -> DataFrame:
    return load_feed(spark, raw_root, DATE)


def bronze_order_items(spark: SparkSession, raw_root: str) -> DataFrame:
    return load_feed(spark, raw_root, ORDER_ITEMS)


def bronze_products(spark: SparkSession, raw_root: str) -> DataFrame:
    return load_feed(spark, raw_root, PRODUCTS)


def table_summary(lake: Lakehouse, layer: str, tables: list[str]) -> DataFrame:
    """Row and column counts of published tables, counted in one Spark job."""
    parts = [lake.read(layer, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count",
                     F.lit(len(lake.read(layer, t).columns)).cast("int").alias("column_count"))
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_all(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None,
                *, preview_rows: int = 5) -> DataFrame:
    """Run the six bronze loads in their fixed order, each as its own write.

    A failure stops the run: tables already written keep their new rows and the
    rest keep their previous version. Returns rows and columns per table.
    """
    lake = lake or Lakehouse(spark)
    lake.ensure_layer(BRONZE)
    for spec in ALL_FEEDS:
        load_feed(spark, raw_root, spec, lake, preview_rows=preview_rows)
    return table_summary(lake, BRONZE, [s.bronze_table for s in ALL_FEEDS])


def bronze_refresh_all(spark: SparkSession, raw_root: str) -> DataFrame:
    return refresh_all(spark, raw_root)


def schema_merge_reload(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None,
                        table: str = "brz_category_evolving") -> DataFrame:
    """Additive schema evolution on a bronze table.

    Load 1 writes the category feed's code, name and file; load 2 replaces it
    with code, file and a new ``display_code`` (trimmed, upper-cased code). The
    table keeps ``category_name`` (now null) and gains ``display_code``. A third
    load that turns ``category_code`` into an int is rejected and leaves the
    table as load 2 wrote it.
    """
    from stratum.sinks.tables import SchemaConflict

    lake = lake or Lakehouse(spark)
    raw = read_raw(spark, raw_root, CATEGORY.landed_table)
    first = raw.select("category_code", "category_name", F.col("src_file").alias("_source_file"))
    # Start from a clean slate so the result does not depend on earlier runs.
    lake.publish(first, BRONZE, table, merge_schema=False)
    second = raw.select("category_code", F.col("src_file").alias("_source_file"),
                        F.upper(F.trim("category_code")).alias("display_code"))
    lake.publish(second, BRONZE, table, merge_schema=True)
    third = raw.select(F.length("category_code").alias("category_code"),
                       F.col("src_file").alias("_source_file"))
    try:
        lake.publish(third, BRONZE, table, merge_schema=True)
        raise AssertionError("a type change was accepted")
    except SchemaConflict:
        pass
    return lake.read(BRONZE, table)


def bronze_schema_merge_reload(spark: SparkSession, raw_root: str) -> DataFrame:
    return schema_merge_reload(spark, raw_root)


def batch_date(source_file: F.Column) -> F.Column:
    """The date after 'batch=' in a landing file path."""
    return F.try_to_date(F.regexp_extract(source_file, r"batch=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1),
                         "yyyy-MM-dd")


def batch_summary(bronze_items: DataFrame) -> DataFrame:
    """Lines, units and unparseable quantities per landing batch and raw channel."""
    return (bronze_items
            .groupBy(batch_date(F.col("_source_file")).alias("batch_date"), "channel")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.count_if(F.col("quantity").isNull()).alias("bad_quantity_lines")))


def landing_batch_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """How many order lines and units arrived per landing batch and channel."""
    return batch_summary(bronze_order_items(spark, raw_root))
