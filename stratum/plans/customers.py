"""Customer analytics: RFM scores, cohorts, repeat buying, activity spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.ranking import value_ranks
from stratum.plans import gold as G
from stratum.plans import silver as S
from stratum.session import stable
from stratum.sinks.tables import Lakehouse
from stratum.sources.readers import read_raw


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


# --------------------------------------------------------------------- RFM ---
def rfm(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) per customer and currency.

    A measure's rank is 1 + the rows of the same currency that are strictly
    worse; score = 1 + floor(5 * (rank - 1) / n). Ranks come from exact prefix
    counts (``value_ranks``), so no task sorts a whole currency.
    """
    base = stable(fact.groupBy("customer_id", "currency").agg(
        F.max("order_date").alias("last_order_date"), F.count_distinct("order_id").alias("frequency"),
        F.sum("total_amount").alias("monetary")))
    as_of = base.agg(F.max("last_order_date")).scalar()
    base = base.withColumn("recency_days", F.datediff(as_of, F.col("last_order_date")))
    out = base
    for measure, score in (("last_order_date", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        r = value_ranks(base, ["currency"], measure).select(
            "currency", measure,
            (1 + F.floor(5 * F.col("n_below") / F.col("n_group"))).cast("int").alias(score))
        out = out.join(r, ["currency", measure], "left")
    return out.select("customer_id", "currency", "last_order_date", F.col("recency_days").cast("int"),
                      "frequency", "monetary", "r_score", "f_score", "m_score",
                      (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).alias("rfm"))


def customer_rfm(spark: SparkSession, raw_root: str) -> DataFrame:
    """RFM segmentation scores per customer and currency."""
    return rfm(G.priced_lines_df(spark, raw_root))


# ------------------------------------------------------------------ cohorts ---
def cohort_retention(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Of customers whose first order fell in a month, how many buy in each later month."""
    active = (lines.join(F.broadcast(calendar.select(F.col("date").alias("order_date"))), "order_date", "left_semi")
              .select("customer_id", F.trunc("order_date", "month").alias("m")).distinct())
    active = stable(active)
    cohort = active.groupBy("customer_id").agg(F.min("m").alias("cohort_month"))
    last_month = active.agg(F.max("m")).scalar()
    activity = (active.join(cohort, "customer_id")
                .select("cohort_month", F.months_between("m", "cohort_month").cast("int").alias("months_since"),
                        "customer_id")
                .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active")))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(
        F.sequence(F.lit(0), F.months_between(last_month, "cohort_month").cast("int"))).alias("months_since"))
    out = grid.join(activity, ["cohort_month", "months_since"], "left")
    return out.select("cohort_month", "months_since", "cohort_size",
                      F.coalesce("active", F.lit(0)).cast("bigint").alias("active")).withColumn(
        "retention", _ratio("active", "cohort_size"))


def monthly_cohort_retention(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly cohort retention matrix over the clean order lines."""
    return cohort_retention(S.silver_lines_df(spark, raw_root), S.silver_date_df(spark, raw_root))


# -------------------------------------------------------------- repeat buys ---
def _orders_per_customer(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))


def repeat_rate(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per = _orders_per_customer(lines)
    geo = dim_customer.select("customer_id", "country_code")
    j = per.join(geo, "customer_id", "left").withColumn("country_code", F.coalesce("country_code", F.lit("Unknown")))
    return j.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") >= 2).alias("repeat_buyers")).withColumn(
        "repeat_rate", _ratio("repeat_buyers", "buyers"))


def repeat_purchase_rate(spark: SparkSession, raw_root: str) -> DataFrame:
    """Share of buyers with two or more orders, by customer country."""
    return repeat_rate(S.silver_lines_df(spark, raw_root), G.dim_customer_df(spark, raw_root))


def first_last(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(
        F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("distinct_products"))


def customer_first_last_order(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per customer: first and last order, orders, lines and distinct products."""
    return first_last(S.silver_lines_df(spark, raw_root))


def without_orders(customers: DataFrame, lines: DataFrame, raw_customers: DataFrame) -> DataFrame:
    buyers = lines.select("customer_id").distinct()
    signup = (raw_customers.select(S.clean_id("customer_id").alias("customer_id"), "src_file")
              .where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.min("src_file").alias("signup_file")))
    return (customers.join(buyers, "customer_id", "left_anti").join(signup, "customer_id", "left")
            .select("customer_id", "country_code", "state", "signup_file"))


def customers_without_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Registered customers with no valid order line, with the extract they first appeared in."""
    raw = read_raw(spark, raw_root, "raw_customers")
    return without_orders(S.clean_customers(raw), S.silver_lines_df(spark, raw_root), raw)


def basket_sizes(lines: DataFrame) -> DataFrame:
    orders = lines.groupBy("order_id").agg(
        F.min("channel").alias("channel"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"))
    return orders.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"), (F.sum("lines") / F.count(F.lit(1))).cast("double").alias("avg_lines"),
        F.max("lines").alias("max_lines"), (F.sum("units") / F.count(F.lit(1))).cast("double").alias("avg_units"),
        F.count_if(F.col("lines") == 1).alias("single_line_orders"))


def basket_size_stats(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lines and units per order, per channel."""
    return basket_sizes(S.silver_lines_df(spark, raw_root))


def interpurchase(lines: DataFrame) -> DataFrame:
    """Gaps in days between a customer's distinct order dates.

    A customer's distinct order dates are bounded by the calendar span, so the
    per-customer window stays small even for the busiest customer.
    """
    days = lines.select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    agg = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"), F.min("gap").alias("min_gap_days"),
        F.max("gap").alias("max_gap_days"), F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    return (agg.where(F.col("order_days") >= 2)
            .select("customer_id", "order_days", "min_gap_days", "max_gap_days",
                    (F.datediff("_last", "_first") / (F.col("order_days") - 1)).cast("double").alias("avg_gap_days")))


def interpurchase_interval(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typical days between purchases per customer with two or more order dates."""
    return interpurchase(S.silver_lines_df(spark, raw_root))


def currency_mix(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    pre = lines.groupBy("customer_id", "currency", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    geo = dim_customer.select("customer_id", "country_code")
    j = pre.join(geo, "customer_id", "left").withColumn("country_code", F.coalesce("country_code", F.lit("Unknown")))
    per = j.groupBy("country_code", "currency").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))
    w = Window.partitionBy("country_code")
    return per.withColumn("line_share", F.col("lines").cast("double") / F.sum("lines").over(w))


def currency_mix_by_country(spark: SparkSession, raw_root: str) -> DataFrame:
    """Which currencies each customer country pays in."""
    return currency_mix(S.silver_lines_df(spark, raw_root), G.dim_customer_df(spark, raw_root))


# ------------------------------------------------------------------ history ---
def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Versioned customer attributes from the monthly extracts (type-2 history).

    Per id and extract file the row is chosen as for the current table; a new
    version starts at the first file and whenever the attributes differ from
    the previous file's (null equals null). A customer's files are bounded by
    the number of extracts, so the per-customer window stays small.
    """
    return _versions(_per_file(raw_customers))


HISTORY_ATTRS = ["phone", "country_code", "country", "state"]


def _versions(rows: DataFrame) -> DataFrame:
    """Version rows from per-file rows (customer_id, file_date, src_file, attributes)."""
    w = Window.partitionBy("customer_id").orderBy("file_date", "src_file")
    prev = F.lag(F.struct(*HISTORY_ATTRS)).over(w)
    starts = rows.withColumn("_new", prev.isNull() | ~F.struct(*HISTORY_ATTRS).eqNullSafe(prev)).where("_new")
    versions = starts.withColumn("valid_to", F.lead("file_date").over(w))
    return versions.select("customer_id", F.col("file_date").alias("valid_from"), *HISTORY_ATTRS, "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def _per_file(raw_customers: DataFrame) -> DataFrame:
    return S.current_customer_per_file(raw_customers).withColumn(
        "file_date", F.try_to_date(F.regexp_extract("src_file", r"customers_([0-9]{4}-[0-9]{2})", 1), "yyyy-MM"))


def merge_customer_history(history: DataFrame, new_extracts: DataFrame) -> DataFrame:
    """Merge newly arrived extract rows into an existing history (extracts arrive in
    file order, each newer than the history).

    Closed versions stay as they are. Each customer's current version is
    replayed together with the new extracts' rows: an unchanged customer keeps
    its version, a changed one gets its current version closed at the new
    file's date and a new current version. Only customers present in the new
    extracts are touched.
    """
    new_rows = _per_file(new_extracts)
    touched = new_rows.select("customer_id").distinct()
    cur = history.where("is_current").join(touched, "customer_id", "left_semi").select(
        "customer_id", F.col("valid_from").alias("file_date"), F.lit("").alias("src_file"), *HISTORY_ATTRS)
    replayed = _versions(cur.unionByName(new_rows.select("customer_id", "file_date", "src_file", *HISTORY_ATTRS)))
    untouched = history.join(touched, "customer_id", "left_anti")
    closed = history.join(touched, "customer_id", "left_semi").where(~F.col("is_current"))
    return untouched.unionByName(closed).unionByName(replayed)


HISTORY_TABLE = "slv_customers_history"
HISTORY_COLUMNS = ["customer_id", "valid_from", *HISTORY_ATTRS, "valid_to", "is_current"]


def update_customer_history(lake: Lakehouse, raw_customers: DataFrame, feed: str) -> DataFrame:
    """Merge the extracts that the stored history table has not seen yet, and return the table.

    Every row of the table carries the feed it was built from and the last
    extract merged, so both change together with the history. A history of
    another feed is replaced; without newer extracts nothing is written. An extract
    that arrives under a name before the last one merged is not taken in.
    """
    stored = lake.read(S.SILVER, HISTORY_TABLE) if lake.exists(S.SILVER, HISTORY_TABLE) else None
    seen = stored.where(F.col("feed") == feed).agg(F.max("last_extract")).first()[0] if stored is not None else None
    new = raw_customers if seen is None else raw_customers.where(F.col("src_file") > seen)
    last = new.agg(F.max("src_file")).first()[0]
    if seen is None or last is not None:
        history = customer_history(new) if seen is None else merge_customer_history(stored.select(*HISTORY_COLUMNS), new)
        stored = lake.publish(history.select(*HISTORY_COLUMNS, F.lit(feed).alias("feed"), F.lit(last).cast("string").alias("last_extract")),
                              S.SILVER, HISTORY_TABLE, merge_schema=False)
    return stored.select(*HISTORY_COLUMNS)


def silver_customers_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Versioned customer history, kept in its table: each run merges only extracts that came since the last."""
    return update_customer_history(Lakehouse(spark), read_raw(spark, raw_root, "raw_customers"), raw_root)


def currency_mismatches(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders paid in a currency other than the one their customer's country pays in most.

    A country's usual currency is the one on most of its lines (ties to the
    smallest code); customers missing from the dimension count as 'Unknown'.
    """
    mix = currency_mix(lines, dim_customer)
    usual = (mix.groupBy("country_code")
             .agg(F.min_by("currency", F.struct(-F.col("lines"), F.col("currency"))).alias("usual_currency")))
    orders = lines.groupBy("order_id", "customer_id", "currency").agg(F.count(F.lit(1)).alias("lines"))
    geo = dim_customer.select("customer_id", "country_code")
    j = (orders.join(geo, "customer_id", "left")
         .withColumn("country_code", F.coalesce("country_code", F.lit("Unknown")))
         .join(usual, "country_code"))
    return j.where(F.col("currency") != F.col("usual_currency")).select(
        "order_id", "customer_id", "country_code", "currency", "usual_currency", "lines")


def order_currency_mismatch(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders whose currency differs from their customer country's usual currency."""
    return currency_mismatches(S.silver_lines_df(spark, raw_root), G.dim_customer_df(spark, raw_root))
