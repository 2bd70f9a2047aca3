"""Gold layer: a star schema over the clean data.

Dimensions: product (with brand and category names), customer, date.
Facts: one row per order line with exact money amounts, and one row per order
and currency. Brands and categories are fixed-size reference feeds and are
broadcast; the product dimension grows with the catalog, so the fact joins it
by shuffle and adaptive execution decides at run time whether it is small
enough to broadcast and splits any skewed product partitions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.calendar import date_key, iso_year, is_weekend
from stratum.plans import silver as S
from stratum.session import stable
from stratum.sinks.tables import Lakehouse

GOLD = "gold"
SALES_SUMMARY_SQL = (Path(__file__).with_name("sql") / "sales_summary.sql").read_text()

FACT_COLUMNS = ["order_id", "item_seq", "date_key", "order_date", "order_ts", "customer_id",
                "product_id", "category_code", "currency", "channel", "coupon_code", "quantity",
                "unit_price", "discount_pct", "gross_amount", "discount_amount", "tax_amount",
                "total_amount"]


def money(col: F.Column) -> F.Column:
    """Two-decimal money; an implausible amount that does not fit is null and its line stays."""
    return col.try_cast("decimal(18,2)")


# -------------------------------------------------------------- dimensions ---
def build_dim_product(products: DataFrame, brands: DataFrame, category: DataFrame) -> DataFrame:
    """Each clean product with brand and category names; unmatched codes keep the product."""
    b = F.broadcast(brands.select(F.col("brand_code").alias("_bc"), F.col("brand_name"),
                                  F.col("category_code").alias("_brand_cat")))
    c = F.broadcast(category.select(F.col("category_code").alias("_cc"), "category_name"))
    p = products.join(b, F.col("brand_code") == F.col("_bc"), "left")
    p = p.withColumn("category_code", F.coalesce("category_code", "_brand_cat"))
    p = p.join(c, F.col("category_code") == F.col("_cc"), "left")
    return p.select("product_id", "sku", "brand_code", "brand_name", "category_code", "category_name",
                    "color", "size", "material", "weight_g", "length_cm", "width_cm", "height_cm",
                    "rating_count")


def build_dim_customer(customers: DataFrame) -> DataFrame:
    """One row per customer; missing geography is labelled 'Unknown'."""
    def known(c: str) -> F.Column:
        return F.when(F.col(c).isNull() | (F.trim(c) == ""), F.lit("Unknown")).otherwise(F.col(c)).alias(c)
    return customers.select("customer_id", "phone", known("country_code"), known("country"), known("state"))


def build_dim_date(dates: DataFrame) -> DataFrame:
    """Calendar dimension with a yyyyMMdd key, ISO year and weekend flag."""
    d = F.col("date")
    return dates.select(date_key(d).alias("date_key"), "date", "year", "month", "quarter",
                        "week_of_year", iso_year(d).alias("iso_year"), "day_name",
                        is_weekend(d).alias("is_weekend"))


# ------------------------------------------------------------------- facts ---
def with_amounts(lines: DataFrame) -> DataFrame:
    """Add decimal(18,2) money to parsed lines.

    gross = quantity * unit_price; discount = gross * pct / 100 rounded to
    cents half away from zero; tax null counts as 0; total = gross - discount + tax.
    """
    f = lines.withColumn("gross_amount", money(F.col("quantity") * F.col("unit_price")))
    f = f.withColumn("discount_amount",
                     money(F.round(F.col("gross_amount") * F.col("discount_pct") / 100, 2)))
    f = f.withColumn("tax_amount", money(F.coalesce("tax_amount", F.lit(0))))
    return f.withColumn("total_amount",
                        money(F.col("gross_amount") - F.col("discount_amount") + F.col("tax_amount")))


def price_lines(lines: DataFrame) -> DataFrame:
    """One row per clean line with its money; all of the fact but the product's category."""
    f = with_amounts(lines).withColumn("date_key", date_key("order_date"))
    return f.select(*(c for c in FACT_COLUMNS if c != "category_code"))


def with_category(rows: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add the category of each row's product_id."""
    cats = dim_product.select(F.col("product_id").alias("_pid"), F.col("category_code"))
    return rows.join(cats, F.col("product_id") == F.col("_pid"), "left").drop("_pid")


def build_fact_order_items(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row per clean line with dimension keys and money."""
    return with_category(price_lines(lines), dim_product).select(*FACT_COLUMNS)


def build_fact_orders(fact: DataFrame) -> DataFrame:
    """One row per (order, currency) with line counts, units and money totals."""
    return fact.groupBy("order_id", "currency").agg(
        F.min("customer_id").alias("customer_id"), F.min("channel").alias("channel"),
        F.min("coupon_code").alias("coupon_code"), F.min("order_date").alias("order_date"),
        F.min("order_ts").alias("order_ts"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("product_id").alias("distinct_products"),
        *[F.sum(c).alias(c) for c in ("gross_amount", "discount_amount", "tax_amount", "total_amount")])


# ------------------------------------------------------- frames from raw ---
def dim_product_df(spark: SparkSession, raw_root: str) -> DataFrame:
    category = S.silver_category_df(spark, raw_root)
    products = S.clean_products(S.read_raw(spark, raw_root, "raw_products"), category)
    brands = stable(S.clean_brands(S.read_raw(spark, raw_root, "raw_brands"), category))  # small, too
    return build_dim_product(products, brands, category)


def dim_customer_df(spark: SparkSession, raw_root: str) -> DataFrame:
    return build_dim_customer(S.silver_customers_df(spark, raw_root))


def dim_date_df(spark: SparkSession, raw_root: str) -> DataFrame:
    return build_dim_date(S.silver_date_df(spark, raw_root))


def priced_lines_df(spark: SparkSession, raw_root: str) -> DataFrame:
    """For analyses that need no product attribute, and so no join of all lines with the products."""
    return price_lines(S.silver_lines_df(spark, raw_root))


def fact_df(spark: SparkSession, raw_root: str) -> DataFrame:
    return build_fact_order_items(S.silver_lines_df(spark, raw_root), dim_product_df(spark, raw_root))


def fact_orders_df(spark: SparkSession, raw_root: str) -> DataFrame:
    return build_fact_orders(priced_lines_df(spark, raw_root))


# ------------------------------------------------------------------ tables ---
def _publish(spark: SparkSession, df: DataFrame, table: str, **kw) -> DataFrame:
    return Lakehouse(spark).publish(df, GOLD, table, merge_schema=False, **kw)


def gold_dim_product(spark: SparkSession, raw_root: str) -> DataFrame:
    """Product dimension (table gold.dim_product)."""
    return _publish(spark, dim_product_df(spark, raw_root), "dim_product")


def gold_dim_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer dimension (table gold.dim_customer)."""
    return _publish(spark, dim_customer_df(spark, raw_root), "dim_customer")


def gold_dim_date(spark: SparkSession, raw_root: str) -> DataFrame:
    """Date dimension (table gold.dim_date)."""
    return _publish(spark, dim_date_df(spark, raw_root), "dim_date")


def gold_fact_order_items(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order-line fact (table gold.fact_order_items)."""
    return _publish(spark, fact_df(spark, raw_root), "fact_order_items")


def gold_fact_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order fact, one row per order and currency (table gold.fact_orders)."""
    return _publish(spark, fact_orders_df(spark, raw_root), "fact_orders")


def refresh_all(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None,
                *, from_silver_tables: bool = False) -> DataFrame:
    """Write the four gold tables (dimensions first) and report rows and fact orphans.

    With ``from_silver_tables`` the published silver tables are the input;
    otherwise silver is computed from the raw feeds on the fly.
    """
    lake = lake or Lakehouse(spark)
    if from_silver_tables:
        def rd(table: str) -> DataFrame:
            return lake.read(S.SILVER, table)
        products, brands, category = rd("slv_products"), rd("slv_brands"), rd("slv_category")
        customers, dates, lines = rd("slv_customers"), rd("slv_date"), rd("slv_order_items")
    else:
        category = S.silver_category_df(spark, raw_root)
        products = S.clean_products(S.read_raw(spark, raw_root, "raw_products"), category)
        brands = S.clean_brands(S.read_raw(spark, raw_root, "raw_brands"), category)
        customers, dates = S.silver_customers_df(spark, raw_root), S.silver_date_df(spark, raw_root)
        lines = S.silver_lines_df(spark, raw_root)
    dp = lake.publish(build_dim_product(products, brands, category), GOLD, "dim_product", merge_schema=False)
    dc = lake.publish(build_dim_customer(customers), GOLD, "dim_customer", merge_schema=False)
    dd = lake.publish(build_dim_date(dates), GOLD, "dim_date", merge_schema=False)
    fact = lake.publish(build_fact_order_items(lines, dp), GOLD, "fact_order_items", merge_schema=False)
    # Orphan keys per dimension are found on distinct fact keys (a hot customer or
    # product is one row there); fact rows are then flagged against those small sets.
    def orphan_keys(col: str, dim: DataFrame) -> DataFrame:
        keys = fact.select(col).distinct()
        return (keys.join(dim.select(col), col, "left_anti")
                .select(col, F.lit(True).alias(f"_o_{col}")))
    flagged = fact.select("customer_id", "product_id", "date_key")
    for col, dim in (("customer_id", dc), ("product_id", dp), ("date_key", dd)):
        flagged = flagged.join(orphan_keys(col, dim), col, "left")
    fact_row = flagged.agg(F.count(F.lit(1)).alias("row_count"),
                           F.count_if(F.col("_o_customer_id").isNotNull() | F.col("_o_product_id").isNotNull()
                                      | F.col("_o_date_key").isNotNull()).alias("orphan_rows"))
    out = fact_row.select(F.lit("fact_order_items").alias("table_name"), "row_count", "orphan_rows")
    for name, df in (("dim_product", dp), ("dim_customer", dc), ("dim_date", dd)):
        out = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(0).cast("bigint").alias("orphan_rows")).unionByName(out)
    return out


def gold_refresh_all(spark: SparkSession, raw_root: str) -> DataFrame:
    return refresh_all(spark, raw_root)


# ------------------------------------------------------------------ layout ---
PARTITIONED_FACT = "fact_order_items_by_month"


def write_partitioned_fact(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None) -> DataFrame:
    """Write the order-line fact laid out by order year and month.

    Rows are rebalanced by the partition columns first, so each month folder
    gets a few large files instead of one small file per task.
    """
    lake = lake or Lakehouse(spark)
    fact = fact_df(spark, raw_root).withColumns(
        {"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    fact = fact.hint("rebalance", "order_year", "order_month")
    return lake.publish(fact, GOLD, PARTITIONED_FACT, merge_schema=False,
                        partition_by=["order_year", "order_month"])


def table_partitioned_write(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lines per (order_year, order_month) partition of the laid-out fact, read back."""
    table = write_partitioned_fact(spark, raw_root)
    return table.groupBy("order_year", "order_month").agg(F.count(F.lit(1)).alias("lines"))


def read_month(lake: Lakehouse, month: str) -> DataFrame:
    """Fact rows of one month ('yyyy-MM'); filters on the partition columns prune folders."""
    year, mon = (int(x) for x in month.split("-"))
    t = lake.read(GOLD, PARTITIONED_FACT)
    return (t.where((F.col("order_year") == year) & (F.col("order_month") == mon))
            .select("order_id", "item_seq", "date_key", "order_date", "customer_id", "product_id",
                    "currency", "quantity", "total_amount"))


def partition_pruned_read(spark: SparkSession, raw_root: str, month: str = "2025-11") -> DataFrame:
    """One month of the laid-out fact, scanning only that month's folder.

    The fact is written first, so the month is that of ``raw_root``; ``read_month``
    reads a fact that is already laid out.
    """
    lake = Lakehouse(spark)
    write_partitioned_fact(spark, raw_root, lake)
    return read_month(lake, month)


# --------------------------------------------------------------------- SQL ---
def sales_summary(spark: SparkSession, fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines, units and money by order year, category and currency, in SQL."""
    fact.createOrReplaceTempView("fact_order_items")
    dim_product.createOrReplaceTempView("dim_product")
    return spark.sql(SALES_SUMMARY_SQL)


def sql_sales_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the gold tables, then summarise sales in SQL over them."""
    lake = Lakehouse(spark)
    refresh_all(spark, raw_root, lake)
    return sales_summary(spark, lake.read(GOLD, "fact_order_items"), lake.read(GOLD, "dim_product"))


def medallion_full_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw feeds to bronze, silver and gold tables, then the SQL sales summary.

    Each layer starts only after the previous one succeeded and reads the
    tables the previous layer published.
    """
    from stratum.plans import bronze

    lake = Lakehouse(spark)
    bronze.refresh_all(spark, raw_root, lake)
    S.refresh_all(spark, raw_root, lake)
    refresh_all(spark, raw_root, lake, from_silver_tables=True)
    return sales_summary(spark, lake.read(GOLD, "fact_order_items"), lake.read(GOLD, "dim_product"))
