"""Silver layer: one clean, typed, current row per business key.

Each cleaning step is a function from raw (landed-text) frames to a clean
frame, so the same logic serves the table refresh and every analysis that
starts from clean data. Choosing the current row per customer or product is an
aggregate (``pick_max``), never a sort of a whole key group in one task; order lines
have a few versions each and are dealt out by order. The category
list and brand list are fixed-size reference feeds; joins against them are
broadcast. The other feeds grow with the data and are joined by shuffle,
with adaptive execution choosing broadcasts at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import parsing as P
from stratum.functions.calendar import day_name, iso_week
from stratum.functions.text import alnum_code, blank_to_null, clean_id, first_word_upper, null_count
from stratum.operators.dedup import pick_max
from stratum.session import stable
from stratum.sinks.tables import Lakehouse
from stratum.sources.readers import read_raw

SILVER = "silver"


# ---------------------------------------------------------------- category ---
def clean_category(raw_category: DataFrame) -> DataFrame:
    """One row per trimmed, upper-cased code with its most common trimmed name."""
    rows = (raw_category
            .select(clean_id("category_code").alias("category_code"),
                    F.trim("category_name").alias("category_name"), "src_file")
            .where(F.col("category_code").isNotNull()))
    per_name = rows.groupBy("category_code", "category_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("src_file").alias("_source_file"))
    # Most rows first, then the smallest name; a null name only if no name exists.
    order = F.struct(F.col("category_name").isNull(), -F.col("n"), F.col("category_name"))
    best = per_name.groupBy("category_code").agg(
        F.min_by(F.struct("category_name", "_source_file"), order).alias("b"))
    return best.select("category_code", "b.category_name", "b._source_file")


def category_lookup(silver_category: DataFrame) -> DataFrame:
    """Map of accepted category spellings to codes: each code, and the upper-cased
    first word of each category name (a code match wins over a name match)."""
    codes = silver_category.select(F.col("category_code").alias("_alias"),
                                   F.col("category_code").alias("_code"), F.lit(0).alias("_prio"))
    words = (silver_category.where(F.col("category_name").isNotNull())
             .select(first_word_upper("category_name").alias("_alias"),
                     F.col("category_code").alias("_code"), F.lit(1).alias("_prio")))
    return (codes.unionByName(words).groupBy("_alias")
            .agg(F.min_by("_code", F.struct("_prio", "_code")).alias("_code")))


def repair_category(df: DataFrame, col: str, lookup: DataFrame) -> DataFrame:
    """Trim and upper-case a category code, then resolve aliases through ``lookup``.

    The lookup comes from the fixed-size category feed, so it is broadcast.
    Unknown values are kept as they are (orphans); null stays null.
    """
    cleaned = df.withColumn(col, F.upper(F.trim(col)))
    joined = cleaned.join(F.broadcast(lookup), F.col(col) == F.col("_alias"), "left")
    return joined.withColumn(col, F.coalesce("_code", col)).drop("_alias", "_code")


# ------------------------------------------------------------------ brands ---
def clean_brands(raw_brands: DataFrame, silver_category: DataFrame) -> DataFrame:
    """One row per symbol-free, upper-cased brand code, with trimmed name and repaired category."""
    rows = (raw_brands
            .select(alnum_code("brand_code").alias("brand_code"), F.trim("brand_name").alias("brand_name"),
                    "category_code", F.col("src_file").alias("_source_file"))
            .where(F.col("brand_code").isNotNull()))
    rows = repair_category(rows, "category_code", category_lookup(silver_category))
    # The brand list is a fixed-size feed, so ranking within a code is cheap.
    w = Window.partitionBy("brand_code").orderBy(
        null_count("brand_name", "category_code"), F.col("_source_file").desc(),
        F.col("brand_name").asc_nulls_last(), F.col("category_code").asc_nulls_last())
    return (rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("brand_code", "brand_name", "category_code", "_source_file"))


# -------------------------------------------------------------------- date ---
def clean_date(raw_dates: DataFrame) -> DataFrame:
    """One row per real calendar day; every attribute is recomputed from the date."""
    days = (raw_dates.select(P.day_first_date("date").alias("date"), "src_file")
            .where(F.col("date").isNotNull())
            .groupBy("date").agg(F.min("src_file").alias("_source_file")))
    d = F.col("date")
    return days.select(d, F.year(d).alias("year"), F.month(d).alias("month"),
                       F.quarter(d).alias("quarter"), iso_week(d).alias("week_of_year"),
                       day_name(d).alias("day_name"), "_source_file")


# --------------------------------------------------------------- customers ---
CUSTOMER_FIELDS = ("phone", "country_code", "country", "state")


def _customer_rows(raw_customers: DataFrame) -> DataFrame:
    return (raw_customers.withColumn("_id", clean_id("customer_id"))
            .where(F.col("_id").isNotNull()))


def _customer_values() -> list:
    return [F.trim("phone").alias("phone"), F.upper(F.trim("country_code")).alias("country_code"),
            F.trim("country").alias("country"), F.trim("state").alias("state")]


def current_customer_per_file(raw_customers: DataFrame) -> DataFrame:
    """Per (cleaned id, extract file): the row with the fewest nulls, then the
    greatest raw phone, country code, country and state."""
    rows = _customer_rows(raw_customers)
    ordering = [-null_count(*CUSTOMER_FIELDS), *[F.col(c) for c in CUSTOMER_FIELDS]]
    picked = pick_max(rows, ["_id", "src_file"], ordering, value_cols=list(CUSTOMER_FIELDS))
    return picked.select(F.col("_id").alias("customer_id"), "src_file", *_customer_values())


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """One current row per customer id, taken from the latest extract file."""
    rows = _customer_rows(raw_customers)
    ordering = [F.col("src_file"), -null_count(*CUSTOMER_FIELDS), *[F.col(c) for c in CUSTOMER_FIELDS]]
    picked = pick_max(rows, ["_id"], ordering, value_cols=["src_file", *CUSTOMER_FIELDS])
    return picked.select(F.col("_id").alias("customer_id"), *_customer_values(),
                         F.col("src_file").alias("_source_file"))


# ---------------------------------------------------------------- products ---
PRODUCT_FIELDS = ("sku", "category_code", "brand_code", "color", "size", "material",
                  "weight_grams", "length_cm", "width_cm", "height_cm", "rating_count")


def clean_products(raw_products: DataFrame, silver_category: DataFrame) -> DataFrame:
    """One current row per product with normalised codes and numeric measures."""
    rows = raw_products.withColumn("product_id", F.upper(F.trim("product_id")))
    ordering = [F.col("src_file"), -null_count(*PRODUCT_FIELDS), F.col("rating_count")]
    cur = pick_max(rows, ["product_id"], ordering, value_cols=["src_file", *PRODUCT_FIELDS])
    cur = repair_category(cur, "category_code", category_lookup(silver_category))
    rating = F.trim("rating_count")
    return cur.select(
        "product_id", F.trim("sku").alias("sku"), "category_code",
        alnum_code("brand_code").alias("brand_code"),
        F.lower(F.trim("color")).alias("color"), F.trim("size").alias("size"),
        F.trim("material").alias("material"),
        P.weight_grams("weight_grams").alias("weight_g"),
        P.number("length_cm", decimal_comma=True).alias("length_cm"),
        P.number("width_cm").alias("width_cm"), P.number("height_cm").alias("height_cm"),
        F.when(rating.rlike(P.INT_TEXT), rating.try_cast("int")).alias("rating_count"),
        F.col("src_file").alias("_source_file"))


# ------------------------------------------------------------- order lines ---
LINE_COLUMNS = ["order_id", "item_seq", "order_date", "order_ts", "customer_id", "product_id",
                "quantity", "currency", "unit_price", "discount_pct", "tax_amount", "channel",
                "coupon_code", "_source_file"]
REJECT_COLUMNS = ["order_id", "item_seq", "reason", "raw_quantity", "raw_unit_price", "_source_file"]


def parse_lines(rows: DataFrame) -> DataFrame:
    """Type and check order-line text. Adds ``reason``: the first failed required
    check, or null when the line is kept."""
    parsed = rows.select(
        F.col("order_id").cast("bigint").alias("order_id"), F.col("item_seq").cast("int").alias("item_seq"),
        P.iso_date("dt").alias("order_date"), P.order_timestamp("order_ts").alias("order_ts"),
        clean_id("customer_id").alias("customer_id"), clean_id("product_id").alias("product_id"),
        P.quantity("quantity").alias("quantity"),
        blank_to_null(F.upper(F.trim("unit_price_currency"))).alias("currency"),
        P.money("unit_price").alias("unit_price"), P.percent("discount_pct").alias("discount_pct"),
        P.decimal_amount("tax_amount").alias("tax_amount"),
        F.lower(F.trim("channel")).alias("channel"), "coupon_code",
        F.col("src_file").alias("_source_file"), "landed_at",
        F.col("quantity").alias("raw_quantity"), F.col("unit_price").alias("raw_unit_price"))
    reason = (F.when(F.col("order_date").isNull(), "bad_order_date")
              .when(F.col("customer_id").isNull(), "missing_customer")
              .when(F.col("product_id").isNull(), "missing_product")
              .when(F.col("quantity").isNull() | (F.col("quantity") < 1), "bad_quantity")
              .when(F.col("unit_price").isNull() | (F.col("unit_price") < 0), "bad_unit_price")
              .when(F.col("currency").isNull(), "missing_currency"))
    return parsed.withColumn("reason", reason)


LINES_PER_TASK = 1_000_000


def deal_by_order(lines: DataFrame, count: int) -> DataFrame:
    """Lines with all lines of an order in one task, and few enough in each to be sorted in its memory."""
    tasks = -(-count // LINES_PER_TASK)
    if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return lines.repartition(tasks, "order_id")
    return lines.repartition("order_id")


def classified_lines(raw_items: DataFrame) -> DataFrame:
    """Current version of every line, parsed, with its reject reason (null if kept).

    The current version is the one with the latest landed_at, then the greatest source file; rows
    of one key in one file are copies. Lines are parsed before they are dealt out, which parses each
    cell once, and dealt out by order, so what is then worked out for each order needs no
    further shuffle.
    """
    latest = Window.partitionBy("order_id", "item_seq").orderBy(F.desc("landed_at"), F.desc("_source_file"))
    return (deal_by_order(parse_lines(raw_items), raw_items.count())
            .withColumn("_version", F.row_number().over(latest)).where("_version = 1").drop("_version"))


def clean_order_items(raw_items: DataFrame) -> DataFrame:
    return classified_lines(raw_items).where(F.col("reason").isNull()).select(*LINE_COLUMNS)


def order_item_rejects(raw_items: DataFrame) -> DataFrame:
    return classified_lines(raw_items).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


# ------------------------------------------------------------ clean frames ---
def silver_category_df(spark: SparkSession, raw_root: str) -> DataFrame:
    """The clean category list, worked out once: it is small, and several joins of most plans need it."""
    return stable(clean_category(read_raw(spark, raw_root, "raw_category")))


def silver_brands_df(spark: SparkSession, raw_root: str) -> DataFrame:
    return clean_brands(read_raw(spark, raw_root, "raw_brands"), silver_category_df(spark, raw_root))


def silver_date_df(spark: SparkSession, raw_root: str) -> DataFrame:
    return clean_date(read_raw(spark, raw_root, "raw_dates"))


def silver_customers_df(spark: SparkSession, raw_root: str) -> DataFrame:
    return clean_customers(read_raw(spark, raw_root, "raw_customers"))


def silver_products_df(spark: SparkSession, raw_root: str) -> DataFrame:
    return clean_products(read_raw(spark, raw_root, "raw_products"), silver_category_df(spark, raw_root))


def silver_lines_df(spark: SparkSession, raw_root: str) -> DataFrame:
    return clean_order_items(read_raw(spark, raw_root, "raw_order_items"))


# ------------------------------------------------------------------ tables ---
def publish_order_items(spark: SparkSession, raw_root: str, lake: Lakehouse) -> dict[str, DataFrame]:
    """Write kept lines and rejects from one pass over the order-line feed."""
    lines = classified_lines(read_raw(spark, raw_root, "raw_order_items")).withColumn(
        "_status", F.when(F.col("reason").isNull(), "kept").otherwise("rejected"))
    return lake.publish_split(lines, SILVER, "_status", {
        "slv_order_items": ("kept", LINE_COLUMNS),
        "slv_order_items_rejects": ("rejected", REJECT_COLUMNS)})


def _publish(spark: SparkSession, df: DataFrame, table: str, lake: Lakehouse | None) -> DataFrame:
    return (lake or Lakehouse(spark)).publish(df, SILVER, table, merge_schema=False)


def silver_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean category list, one row per upper-case code (table slv_category)."""
    return _publish(spark, silver_category_df(spark, raw_root), "slv_category", None)


def silver_brands(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean brands, one row per brand code (table slv_brands)."""
    return _publish(spark, silver_brands_df(spark, raw_root), "slv_brands", None)


def silver_date(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean calendar, one row per day (table slv_date)."""
    return _publish(spark, silver_date_df(spark, raw_root), "slv_date", None)


def silver_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current customers from the latest extract (table slv_customers)."""
    return _publish(spark, silver_customers_df(spark, raw_root), "slv_customers", None)


def silver_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current products with numeric measures (table slv_products)."""
    return _publish(spark, silver_products_df(spark, raw_root), "slv_products", None)


def silver_order_items(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current, typed order lines that pass the required checks (table slv_order_items)."""
    return publish_order_items(spark, raw_root, Lakehouse(spark))["slv_order_items"]


def silver_order_items_rejects(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current order-line versions that fail a required check, with the first failed rule."""
    return publish_order_items(spark, raw_root, Lakehouse(spark))["slv_order_items_rejects"]


SILVER_SOURCES = [("slv_category", "raw_category"), ("slv_brands", "raw_brands"),
                  ("slv_date", "raw_dates"), ("slv_customers", "raw_customers"),
                  ("slv_products", "raw_products"), ("slv_order_items", "raw_order_items")]


def refresh_all(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None) -> DataFrame:
    """Build every silver table (dimensions before order lines) and reconcile row counts."""
    lake = lake or Lakehouse(spark)
    lake.publish(silver_category_df(spark, raw_root), SILVER, "slv_category", merge_schema=False)
    cat = lake.read(SILVER, "slv_category")
    lake.publish(clean_brands(read_raw(spark, raw_root, "raw_brands"), cat), SILVER, "slv_brands",
                 merge_schema=False)
    lake.publish(silver_date_df(spark, raw_root), SILVER, "slv_date", merge_schema=False)
    lake.publish(silver_customers_df(spark, raw_root), SILVER, "slv_customers", merge_schema=False)
    lake.publish(clean_products(read_raw(spark, raw_root, "raw_products"), cat), SILVER, "slv_products",
                 merge_schema=False)
    publish_order_items(spark, raw_root, lake)
    counts = None
    for table, raw in SILVER_SOURCES:
        sources = [(read_raw(spark, raw_root, raw), "input_rows"), (lake.read(SILVER, table), "output_rows")]
        if table == "slv_order_items":
            sources.append((lake.read(SILVER, "slv_order_items_rejects"), "rejected_rows"))
        for df, kind in sources:
            part = df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), "n")
            counts = part if counts is None else counts.unionByName(part)
    summary = counts.groupBy("table_name").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).cast("bigint").alias(k)
        for k in ("input_rows", "output_rows", "rejected_rows")])
    return summary.withColumn("dropped_rows",
                              F.col("input_rows") - F.col("output_rows") - F.col("rejected_rows"))


def silver_refresh_all(spark: SparkSession, raw_root: str) -> DataFrame:
    return refresh_all(spark, raw_root)
