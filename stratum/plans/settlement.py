"""What orders came to in the end: exchange rates, order headers, returns, and the
reports that need them.

Rates and the calendar are fixed-size feeds and are broadcast. Everything else is
reduced per order line or per order before it is joined, so no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import parsing as P
from stratum.functions.text import blank_to_null, clean_id
from stratum.operators.dedup import pick_max
from stratum.plans import gold as G
from stratum.plans import silver as S
from stratum.plans.customers import customer_history
from stratum.session import stable
from stratum.sinks.tables import Lakehouse
from stratum.sources.readers import read_raw

LINE = ["order_id", "item_seq"]
PAIR = ["from_currency", "to_currency"]


# ---------------------------------------------------------- exchange rates ---
def clean_rates(raw_rates: DataFrame, calendar: DataFrame) -> DataFrame:
    """One rate per currency pair and calendar day: the latest quote on or before it.

    Of several quotes for a day the one in the last file counts (revised files
    sort last), then the greatest. Days before a pair's first quote have no row.
    """
    rate = F.regexp_replace(F.trim("rate"), ",", ".")
    quotes = raw_rates.select(
        clean_id("from_currency").alias("from_currency"), clean_id("to_currency").alias("to_currency"),
        P.iso_date("rate_date").alias("quoted_on"),
        F.when(rate.rlike(P.DECIMAL_TEXT), rate.try_cast("decimal(18,8)")).alias("rate"), "src_file")
    quotes = quotes.where("rate > 0 and quoted_on is not null and from_currency is not null and to_currency is not null")
    daily = pick_max(quotes, [*PAIR, "quoted_on"], [F.col("src_file"), F.col("rate")], value_cols=["rate"], tiebreak=False)
    following = F.lead("quoted_on").over(Window.partitionBy(*PAIR).orderBy("quoted_on"))
    last_day = calendar.agg(F.max("date")).scalar()
    return (daily.withColumn("until", F.coalesce(F.date_sub(following, 1), last_day)).where("until >= quoted_on")
            .withColumn("rate_date", F.explode(F.sequence("quoted_on", "until")))
            .join(F.broadcast(calendar.select(F.col("date").alias("rate_date"))), "rate_date", "left_semi")
            .select("rate_date", *PAIR, "rate", "quoted_on"))


def rates_df(spark: SparkSession, raw_root: str) -> DataFrame:
    return clean_rates(read_raw(spark, raw_root, "raw_exchange_rates"), S.silver_date_df(spark, raw_root))


def silver_exchange_rates(spark: SparkSession, raw_root: str) -> DataFrame:
    """Daily exchange rates without gaps (table slv_exchange_rates)."""
    return Lakehouse(spark).publish(rates_df(spark, raw_root), S.SILVER, "slv_exchange_rates", merge_schema=False)


# ----------------------------------------------------------- order headers ---
def clean_headers(raw_headers: DataFrame) -> DataFrame:
    """The current header of every order, typed; what is null there is not filled from older ones."""
    current = pick_max(raw_headers, ["order_id"], [F.col("landed_at"), F.col("src_file")], tiebreak=False)
    count = F.trim("line_count")
    return current.select(
        F.col("order_id").cast("bigint").alias("order_id"), blank_to_null(F.lower(F.trim("order_status"))).alias("order_status"),
        *[clean_id(c).alias(c) for c in ("customer_id", "ship_country_code", "currency")],
        F.when(count.rlike(r"^[0-9]+\z"), count.try_cast("int")).alias("line_count"),
        P.decimal_amount("order_total").alias("order_total"), F.col("src_file").alias("_source_file"))


def headers_df(spark: SparkSession, raw_root: str) -> DataFrame:
    return clean_headers(read_raw(spark, raw_root, "raw_order_headers"))


def silver_order_headers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current order headers, one row per order (table slv_order_headers)."""
    return Lakehouse(spark).publish(headers_df(spark, raw_root), S.SILVER, "slv_order_headers", merge_schema=False)


def header_findings(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Where headers and lines disagree. ``lines`` are the current lines with ``reason``, rejected ones included."""
    kept = F.col("reason").isNull()
    orders = G.with_amounts(lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~kept).alias("rejected"),
        F.min(F.when(kept, F.col("customer_id"))).alias("buyer"),
        F.min("currency").alias("low"), F.max("currency").alias("high"),
        F.sum(F.when(kept, F.col("total_amount"))).cast("decimal(28,2)").alias("total"))
    both = (headers.select("order_id", "customer_id", "currency", "line_count", "order_total", F.lit(True).alias("has_header"))
            .join(orders, "order_id", "full"))
    comparable = (F.col("rejected") == 0) & (F.col("low") == F.col("currency")) & (F.col("high") == F.col("currency"))

    def finding(name: str, when: F.Column, header: F.Column, found: F.Column) -> F.Column:
        return F.when(when, F.struct(F.lit(name).alias("finding"), header.cast("string").alias("header_value"),
                                     found.cast("string").alias("lines_value")))

    none, col = F.lit(None), F.col
    found = F.array_compact(F.array(
        finding("no_lines", col("n").isNull(), none, none),
        finding("no_header", col("has_header").isNull(), none, none),
        finding("line_count", col("line_count") != col("n"), col("line_count"), col("n")),
        finding("customer", col("customer_id") != col("buyer"), col("customer_id"), col("buyer")),
        finding("total", comparable & (col("order_total") != col("total")), col("order_total"), col("total"))))
    return both.select("order_id", F.inline(found))


def check_order_headers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Missing partners and differences between order headers and order lines."""
    return header_findings(headers_df(spark, raw_root), S.classified_lines(read_raw(spark, raw_root, "raw_order_items")))


# ----------------------------------------------------------------- returns ---
def judged_returns(raw_returns: DataFrame, priced: DataFrame) -> DataFrame:
    """Every return record once, with its order line's columns and ``reason`` (null if it is valid).

    A record is valid if its quantity is a whole number of 0 (the line was
    cancelled) or less (units sent back) and its order line exists.
    """
    records = pick_max(raw_returns, ["return_id"], [F.col("src_file")], tiebreak=False)
    text = F.trim("quantity")
    records = records.select("return_id", *LINE, F.when(text.rlike(P.INT_TEXT), text.try_cast("bigint")).alias("change"),
                             F.col("quantity").alias("raw_quantity"), P.iso_date("return_dt").alias("return_date"),
                             F.col("src_file").alias("_source_file"))
    lines = priced.select(*LINE, "order_date", "customer_id", "product_id", "currency", "quantity", "total_amount")
    reason = (F.when(F.col("change").isNull() | (F.col("change") > 0), "bad_quantity")
              .when(F.col("order_date").isNull(), "no_order_line"))
    return records.join(lines, LINE, "left").withColumn("reason", reason)


def returned_lines(judged: DataFrame) -> DataFrame:
    """One row per order line that came back or was cancelled, with units and money."""
    copied = ["order_date", "customer_id", "product_id", "currency", "quantity", "total_amount"]
    lines = judged.where("reason is null").groupBy(*LINE).agg(
        *[F.first(c).alias(c) for c in copied], F.bool_or(F.col("change") == 0).alias("cancelled"),
        F.sum(-F.col("change")).alias("back"), F.max("return_date").alias("last_return_date"))
    units = F.when(F.col("cancelled"), F.col("quantity")).otherwise(F.least("back", F.col("quantity").cast("bigint")))
    refund = F.round(F.col("total_amount") * F.col("returned_units").cast("decimal(10,0)") / F.col("quantity"), 2)
    return lines.withColumn("returned_units", units.cast("bigint")).select(
        *LINE, "order_date", "customer_id", "product_id", "currency",
        F.when(F.col("cancelled"), "cancelled").otherwise("returned").alias("kind"), "returned_units",
        refund.cast("decimal(18,2)").alias("refund_amount"), "last_return_date")


def returns_and_cancellations(spark: SparkSession, raw_root: str) -> DataFrame:
    """Returned and cancelled order lines; records that fit no line or have no usable
    quantity go to table slv_returns_rejects."""
    judged = stable(judged_returns(read_raw(spark, raw_root, "raw_returns"), G.priced_lines_df(spark, raw_root)))
    rejects = judged.where("reason is not null").select("return_id", *LINE, "reason", "raw_quantity", "_source_file")
    Lakehouse(spark).publish(rejects, S.SILVER, "slv_returns_rejects", merge_schema=False)
    return returned_lines(judged)


# --------------------------------------------------------------- net sales ---
def net_sales(fact: DataFrame, returned: DataFrame, rates: DataFrame, currency: str) -> DataFrame:
    """Sales less refunds per month and category in one currency. Lines without a rate
    are counted as unconverted and are in no sum."""
    to_one = rates.where(F.col("to_currency") == currency).select(
        F.col("rate_date").alias("order_date"), F.col("from_currency").alias("currency"), "rate")
    lines = (fact.select(*LINE, "order_date", "currency", "category_code", "total_amount")
             .join(returned.select(*LINE, "refund_amount"), LINE, "left")
             .join(F.broadcast(to_one), ["order_date", "currency"], "left")
             .withColumn("rate", F.when(F.col("currency") == currency, F.lit(1).cast("decimal(18,8)")).otherwise(F.col("rate"))))

    def converted(amount: str) -> F.Column:
        return F.coalesce(F.sum(F.round(F.col(amount) * F.col("rate"), 2)), F.lit(0)).cast("decimal(28,2)")

    return (lines.groupBy(F.trunc("order_date", "month").alias("order_month"), "category_code")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("rate").isNull()).alias("unconverted_lines"),
                 converted("total_amount").alias("sales_amount"), converted("refund_amount").alias("refund_amount"))
            .withColumn("net_amount", (F.col("sales_amount") - F.col("refund_amount")).cast("decimal(28,2)")))


def net_sales_reporting_currency(spark: SparkSession, raw_root: str, currency: str = "USD") -> DataFrame:
    """Monthly net sales per category in the reporting currency."""
    fact = stable(G.fact_df(spark, raw_root))
    returned = returned_lines(judged_returns(read_raw(spark, raw_root, "raw_returns"), fact))
    return net_sales(fact, returned, rates_df(spark, raw_root), currency)


# ------------------------------------------------------------- restatement ---
def restated_months(raw_items: DataFrame) -> DataFrame:
    """Each month's sales as known when it closed and as known now.

    A version of a line stands until the next one lands. It counts as closed if
    it stood when its own month ended, and as current if nothing replaced it, so
    all months are compared in one pass over the versions.
    """
    versions = S.parse_lines(raw_items.dropDuplicates([*LINE, "src_file"])).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    replaced = F.lead("landed_at").over(Window.partitionBy(*LINE).orderBy("landed_at", "_source_file"))
    month = F.trunc("order_date", "month")
    close = F.add_months(month, 1).cast("timestamp_ntz")
    lines = G.with_amounts(versions.withColumn("replaced_at", replaced).where("reason is null")).select(
        month.alias("order_month"), "currency", "total_amount", F.col("replaced_at").isNull().alias("current"),
        ((F.col("landed_at") < close) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= close))).alias("closed"))

    def amount(flag: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("total_amount"))), F.lit(0)).cast("decimal(28,2)").alias(f"{flag}_amount")

    return (lines.where("closed or current").groupBy("order_month", "currency")
            .agg(F.count_if("closed").alias("closed_lines"), F.count_if("current").alias("current_lines"), amount("closed"), amount("current"))
            .withColumn("restated_amount", (F.col("current_amount") - F.col("closed_amount")).cast("decimal(28,2)")))


def month_close_restatement(spark: SparkSession, raw_root: str) -> DataFrame:
    """How late and corrected lines changed the months' sales after their close."""
    return restated_months(read_raw(spark, raw_root, "raw_order_items"))


# --------------------------------------------------------------- customers ---
def with_customer_version(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Each line with the customer attributes that held on its order date.

    A customer's versions (one per extract at most) travel as one array, so every
    line meets one row, however many versions its customer has.
    """
    fields = ["valid_from", "country_code", "country", "state"]
    versions = history.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("versions"))
    begun = F.filter("versions", lambda v: v["valid_from"] <= F.col("order_date"))
    match = F.when(F.col("versions").isNull(), "none").when(F.size("begun") > 0, "valid").otherwise("first")
    return (lines.select(*LINE, "order_date", "customer_id").join(versions, "customer_id", "left").withColumn("begun", begun)
            .withColumn("version", F.coalesce(F.try_element_at("begun", F.lit(-1)), F.get("versions", F.lit(0))))
            .select(*LINE, "order_date", "customer_id", match.alias("version_match"), *[F.col("version")[c].alias(c) for c in fields]))


def gold_fact_customer_version(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order lines with the geography their customer had at the time (table gold.fact_customer_version)."""
    history = customer_history(read_raw(spark, raw_root, "raw_customers"))
    return Lakehouse(spark).publish(with_customer_version(S.silver_lines_df(spark, raw_root), history), G.GOLD,
                                    "fact_customer_version", merge_schema=False)


def lifetime_value(priced: DataFrame, calendar: DataFrame) -> DataFrame:
    """Spend to date and next year's projected spend per customer and currency.

    The projection is last year's number of orders times the average order
    value; the year ends with the latest order date that is in the calendar.
    """
    lines = stable(priced.select("customer_id", "currency", "order_id", "order_date", "total_amount"))
    days = F.broadcast(calendar.select(F.col("date").alias("order_date")))
    as_of = lines.select("order_date").distinct().join(days, "order_date", "left_semi").agg(F.max("order_date")).scalar()
    recent = F.col("order_date").between(F.date_sub(as_of, 364), as_of)
    orders = lines.groupBy("customer_id", "currency", "order_id").agg(F.sum("total_amount").alias("spend"), F.bool_or(recent).alias("recent"))
    return (orders.groupBy("customer_id", "currency")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("spend").cast("decimal(28,2)").alias("spend_to_date"),
                 F.count_if("recent").alias("orders_last_year"))
            .withColumn("avg_order_value", F.col("spend_to_date").cast("double") / F.col("orders"))
            .withColumn("projected_next_year", F.col("orders_last_year") * F.col("avg_order_value"))
            .select("customer_id", "currency", "orders", "spend_to_date", "avg_order_value", "orders_last_year", "projected_next_year"))


def customer_lifetime_value(spark: SparkSession, raw_root: str) -> DataFrame:
    """What each customer has spent and is likely to spend in the next year."""
    return lifetime_value(G.priced_lines_df(spark, raw_root), S.silver_date_df(spark, raw_root))
