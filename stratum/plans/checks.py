"""Validation jobs: findings about the raw feeds and the clean tables.

The raw feeds are checked as received (exact text), because their declared
non-null keys and types are not enforced on load. The clean tables are checked
for broken links and implausible values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import parsing as P
from stratum.functions.calendar import day_name, iso_week
from stratum.functions.text import clean_id, is_missing
from stratum.operators.quality import (missing_counts, orphans, repeated_keys, rule_findings,
                                       rule_summary)
from stratum.plans import silver as S
from stratum.sources.feeds import FEEDS
from stratum.session import stable
from stratum.sources.readers import read_raw

# Raw table, key expression and feed columns (lineage columns excluded) per feed.
RAW_FEEDS = {
    "raw_brands": FEEDS["brands"], "raw_category": FEEDS["category"],
    "raw_customers": FEEDS["customers"], "raw_dates": FEEDS["date"],
    "raw_order_items": FEEDS["order_items"], "raw_products": FEEDS["products"],
}


def raw_key(table: str) -> F.Column:
    """A feed's key as exact text; order lines use 'order_id-item_seq'."""
    if table == "raw_order_items":
        return F.concat_ws("-", F.col("order_id").cast("string"), F.col("item_seq").cast("string"))
    return F.col(RAW_FEEDS[table].key[0])


# ---------------------------------------------------------- required keys ---
REQUIRED = {
    "raw_brands": ["brand_code"], "raw_category": ["category_code"],
    "raw_customers": ["customer_id"], "raw_dates": ["date"], "raw_products": ["product_id"],
    "raw_order_items": ["dt", "order_ts", "customer_id", "product_id", "quantity", "unit_price",
                        "unit_price_currency"],
}


def check_required(spark: SparkSession, raw_root: str) -> DataFrame:
    """Missing (null, empty or white-space) values per required column, one pass per feed."""
    out = None
    for table, cols in REQUIRED.items():
        part = missing_counts(read_raw(spark, raw_root, table), table, cols)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- repeats ---
def check_unique(spark: SparkSession, raw_root: str) -> DataFrame:
    """Repeated keys per raw feed: exact copies versus conflicting versions."""
    out = None
    for table, spec in RAW_FEEDS.items():
        part = repeated_keys(read_raw(spark, raw_root, table), table, raw_key(table), spec.columns)
        out = part if out is None else out.unionByName(part)
    return out


def dq_scorecard(spark: SparkSession, raw_root: str) -> DataFrame:
    """One health row per raw feed: size, copies, null and repeated keys, files."""
    out = None
    for table in RAW_FEEDS:
        raw = read_raw(spark, raw_root, table)
        per_key = raw.groupBy(raw_key(table).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        keys = per_key.agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_key_rows"),
            F.count_if(F.col("k").isNotNull()).alias("distinct_keys"),
            F.count_if(F.col("k").isNotNull() & (F.col("n") >= 2)).alias("repeated_keys"))
        distinct_rows = raw.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"),
                                           F.count_distinct("src_file").alias("files"))
        part = keys.unionByName(distinct_rows, allowMissingColumns=True).agg(
            *[F.max(c).cast("bigint").alias(c) for c in
              ("rows", "null_key_rows", "distinct_keys", "repeated_keys", "distinct_rows", "files")])
        part = part.select(F.lit(table).alias("feed"), "rows",
                           (F.col("rows") - F.col("distinct_rows")).alias("copy_rows"),
                           "null_key_rows", "distinct_keys", "repeated_keys", "files")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ links ---
def check_references(spark: SparkSession, raw_root: str) -> DataFrame:
    """Foreign-key values of the clean tables that have no parent row."""
    category = stable(S.silver_category_df(spark, raw_root))
    brands = stable(S.clean_brands(read_raw(spark, raw_root, "raw_brands"), category))
    products = stable(S.clean_products(read_raw(spark, raw_root, "raw_products"), category)
                      .select("product_id", "brand_code", "category_code"))
    customers = S.silver_customers_df(spark, raw_root)
    dates = S.silver_date_df(spark, raw_root)
    lines = stable(S.silver_lines_df(spark, raw_root).select("customer_id", "product_id", "order_date"))
    col = F.col
    parts = [
        orphans(products, col("brand_code"), brands, col("brand_code"), "products.brand_code->brands"),
        orphans(products, col("category_code"), category, col("category_code"),
                "products.category_code->category"),
        orphans(brands, col("category_code"), category, col("category_code"),
                "brands.category_code->category"),
        orphans(lines, col("customer_id"), customers, col("customer_id"),
                "order_items.customer_id->customers"),
        orphans(lines, col("product_id"), products, col("product_id"), "order_items.product_id->products"),
        orphans(lines, F.date_format("order_date", "yyyy-MM-dd"), dates,
                F.date_format("date", "yyyy-MM-dd"), "order_items.order_date->date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------- rules ---
def _int_text(col: str) -> F.Column:
    t = F.trim(col)
    return F.when(t.rlike(P.INT_TEXT), t.try_cast("int"))


def check_calendar_rules(spark: SparkSession, raw_root: str) -> DataFrame:
    """Calendar rows whose stated year, day name, quarter or week contradict their date."""
    raw = read_raw(spark, raw_root, "raw_dates")
    d = P.day_first_date("date")
    rows = raw.select("date", "year", "day_name", "quarter", "week_of_year", d.alias("_d"),
                      _int_text("year").alias("_y"), _int_text("quarter").alias("_q"),
                      _int_text("week_of_year").alias("_w"))
    dd, y, q, w = F.col("_d"), F.col("_y"), F.col("_q"), F.col("_w")
    ok = dd.isNotNull()

    def breaks(cond: F.Column) -> F.Column:
        return ok & F.coalesce(cond, F.lit(True))

    rules = {
        "bad_date": dd.isNull(),
        "year_mismatch": breaks(y != F.year(dd)),
        "day_name_mismatch": breaks(F.lower(F.trim("day_name")) != F.lower(day_name(dd))),
        "quarter_mismatch": breaks(q != F.quarter(dd)),
        "negative_week": breaks(w < 0),
        "week_mismatch": breaks(F.abs(w) != iso_week(dd)),
    }
    stated = {"bad_date": F.lit(None).cast("string"), "year_mismatch": F.col("year"),
              "day_name_mismatch": F.col("day_name"), "quarter_mismatch": F.col("quarter"),
              "negative_week": F.col("week_of_year"), "week_mismatch": F.col("week_of_year")}
    found = rule_findings(rows, rules, keep=["date", "year", "day_name", "quarter", "week_of_year"])
    value = F.lit(None).cast("string")
    for rule, col in stated.items():
        value = F.when(F.col("rule") == rule, col).otherwise(value)
    return found.select(F.col("date").alias("date_text"), "rule", value.alias("stated_value"))


CUSTOMER_RULES = ["code_not_upper", "code_not_two_letters", "padded_text", "phone_missing",
                  "phone_few_digits", "state_missing", "id_not_clean"]


def check_customer_rules(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer extract rows with malformed contact or geography fields, per rule."""
    raw = read_raw(spark, raw_root, "raw_customers").where(~is_missing("customer_id"))
    cc, phone = F.col("country_code"), F.col("phone")
    rules = {
        "code_not_upper": cc != F.upper(F.trim(cc)),
        "code_not_two_letters": ~F.trim(cc).rlike("^[A-Za-z]{2}$"),
        "padded_text": (F.col("country") != F.trim("country")) | (F.col("state") != F.trim("state")),
        "phone_missing": is_missing("phone"),
        "phone_few_digits": F.length(F.regexp_replace(phone, "[^0-9]", "")) < 7,
        "state_missing": is_missing("state"),
        "id_not_clean": F.col("customer_id") != F.upper(F.trim("customer_id")),
    }
    rules = {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}
    found = rule_findings(raw, rules, keep=[clean_id("customer_id").alias("id")])
    return rule_summary(found, CUSTOMER_RULES, "id", "rows", "customers")


LINE_RULES = ["ts_missing", "ts_date_mismatch", "discount_out_of_range", "tax_missing",
              "tax_negative", "price_zero", "date_before_2000"]


def order_line_rule_summary(lines: DataFrame) -> DataFrame:
    ts, pct, tax = F.col("order_ts"), F.col("discount_pct"), F.col("tax_amount")
    rules = {
        "ts_missing": ts.isNull(),
        "ts_date_mismatch": ts.isNotNull() & (F.to_date(ts) != F.col("order_date")),
        "discount_out_of_range": (pct < 0) | (pct > 100),
        "tax_missing": tax.isNull(),
        "tax_negative": tax < 0,
        "price_zero": F.col("unit_price") == 0,
        "date_before_2000": F.col("order_date") < F.lit("2000-01-01").cast("date"),
    }
    rules = {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}
    found = rule_findings(lines, rules, keep=["order_id"])
    return rule_summary(found, LINE_RULES, "order_id", "line_count", "order_count")


def check_order_line_rules(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean order lines breaking plausibility rules, per rule (all rules listed)."""
    return order_line_rule_summary(S.silver_lines_df(spark, raw_root))


ORDER_ATTRIBUTES = ["order_date", "order_ts", "customer_id", "currency", "channel", "coupon_code"]


def order_consistency(lines: DataFrame) -> DataFrame:
    """(order, attribute) pairs whose lines carry two or more values (null is a value)."""
    pairs = ", ".join(f"'{a}', CAST({a} AS STRING)" for a in ORDER_ATTRIBUTES)
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    values = (lines.select("order_id", F.expr(f"stack({len(ORDER_ATTRIBUTES)}, {pairs}) AS (attribute, v)"))
              .groupBy("order_id", "attribute")
              .agg(F.count_distinct(F.struct("v")).alias("distinct_values"))
              .where(F.col("distinct_values") >= 2))
    return (values.join(per_order, "order_id")
            .select("order_id", "attribute", "distinct_values", "lines"))


def check_order_consistency(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders whose lines disagree on order-level attributes."""
    return order_consistency(S.silver_lines_df(spark, raw_root))


# --------------------------------------------------------------- malformed ---
MALFORMED_FIELDS = {
    "raw_dates": [("quarter", "int"), ("week_of_year", "int")],
    "raw_order_items": [("quantity", "int"), ("unit_price", "float"), ("tax_amount", "float")],
    "raw_products": [("width_cm", "float"), ("height_cm", "float"), ("rating_count", "int")],
}


def malformed_rows_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every numeric field whose text the declared bronze type would turn into null."""
    out = None
    for table, fields in MALFORMED_FIELDS.items():
        raw = read_raw(spark, raw_root, table)
        first = raw.columns[0]
        bad = F.array_compact(F.array(*[
            F.when(F.col(c).isNotNull() & P.declared(c, t).isNull(),
                   F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_value")))
            for c, t in fields]))
        part = (raw.select(F.lit(table).alias("feed"), "src_file", F.col(first).alias("row_key"),
                           F.explode(bad).alias("b"))
                .select("feed", "src_file", "row_key", "b.field", "b.raw_value"))
        out = part if out is None else out.unionByName(part)
    return out


# -------------------------------------------------------------- landing ---
def load_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    """Where every landing file's lines went: kept, rejected, superseded or copies."""
    raw = read_raw(spark, raw_root, "raw_order_items")
    file_keys = raw.groupBy("src_file", "order_id", "item_seq").agg(
        F.count(F.lit(1)).alias("n"), F.max("landed_at").alias("landed_at"))
    current = S.classified_lines(raw).select("order_id", "item_seq", F.col("_source_file").alias("_cur"),
                                             F.col("reason").isNull().alias("_kept"))
    j = file_keys.join(current, ["order_id", "item_seq"], "left")
    mine = F.col("_cur") == F.col("src_file")
    return j.groupBy("src_file").agg(
        F.max("landed_at").alias("landed_at"), F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("copies"),
        F.count_if(mine & F.col("_kept")).alias("kept"),
        F.count_if(mine & ~F.col("_kept")).alias("rejected"),
        F.count_if(~mine).alias("superseded"))


def late_order_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lines per lateness in days (landing date minus order date), for lateness of 1 or more."""
    raw = read_raw(spark, raw_root, "raw_order_items")
    late = raw.select(F.datediff(F.to_date("landed_at"), P.iso_date("dt")).alias("lateness_days"),
                      "order_id", "src_file").where(F.col("lateness_days") >= 1)
    return late.groupBy("lateness_days").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("src_file").alias("files"))


def resent_and_corrected_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lines delivered in two or more files: plain re-sends versus corrections."""
    raw = read_raw(spark, raw_root, "raw_order_items")
    cols = RAW_FEEDS["raw_order_items"].columns
    # A cheap first pass finds keys seen in more than one file; exact counts follow for those only.
    multi = (raw.groupBy("order_id", "item_seq")
             .agg(F.min("src_file").alias("_a"), F.max("src_file").alias("_b"))
             .where(F.col("_a") != F.col("_b")).select("order_id", "item_seq"))
    rows = raw.join(multi, ["order_id", "item_seq"], "left_semi")
    agg = rows.groupBy("order_id", "item_seq").agg(
        F.count_distinct("src_file").alias("files"),
        F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("versions"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    return agg.select("order_id", "item_seq", "files", "versions",
                      F.when(F.col("versions") == 1, "resend").otherwise("correction").alias("kind"),
                      "first_landed_at", "last_landed_at")


def malformed_csv_rows(spark: SparkSession, path: str, spec) -> DataFrame:
    """Raw text and file of CSV rows that a permissive typed read would damage.

    A row is reported when a field does not fit its declared type or the row
    has the wrong number of fields. All columns are materialised before the
    filter, because the parser only checks the columns a query reads.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType(spec.schema.fields + [StructField("_corrupt_record", StringType(), True)])
    df = (spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt_record").csv(path)
          .select("*", F.col("_metadata.file_path").alias("source_file")))
    return stable(df).where(F.col("_corrupt_record").isNotNull()).select(
        F.lit(spec.name).alias("feed"), "source_file", F.col("_corrupt_record").alias("raw_text"))


def landing_file_latency(spark: SparkSession, raw_root: str) -> DataFrame:
    """Freshness of every landing batch: files, lines and how many hours after the
    end of the batch day its first and last file arrived."""
    raw = read_raw(spark, raw_root, "raw_order_items")
    from stratum.plans.bronze import batch_date

    # From date and clock time, so a change to daylight saving does not shift them.
    landed = F.col("landed_at").cast("timestamp_ntz")
    clock = F.hour(landed) + F.minute(landed) / 60 + F.extract(F.lit("SECOND"), landed).cast("double") / 3600
    hours = 24 * F.datediff(landed, F.date_add(batch_date(F.col("src_file")), 1)) + clock
    rows = raw.select(batch_date(F.col("src_file")).alias("batch_date"), "src_file", "landed_at", hours.alias("h"))
    return rows.groupBy("batch_date").agg(
        F.count_distinct("src_file").alias("files"), F.count(F.lit(1)).alias("lines"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
        F.min("h").alias("first_hours_after_day"), F.max("h").alias("last_hours_after_day"))
