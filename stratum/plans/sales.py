"""Sales analytics over the gold order-line fact.

Every measure is summed per currency; money is never converted. Large joins
are avoided by aggregating the fact to the grain the answer needs before it
meets a dimension, so a hot customer or product arrives at the join as a
handful of rows instead of a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.ranking import exact_percentiles, top_k
from stratum.plans import gold as G
from stratum.plans import silver as S
from stratum.session import stable

MONEY = ("gross_amount", "discount_amount", "tax_amount", "total_amount")
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _sums(*cols: str) -> list:
    return [F.sum(c).alias(c) for c in cols]


def _ratio(num: str | F.Column, den: str | F.Column) -> F.Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def category_names(dim_product: DataFrame) -> DataFrame:
    """Category code to name, from the product dimension (one row per code)."""
    return (dim_product.where(F.col("category_code").isNotNull())
            .groupBy("category_code").agg(F.max("category_name").alias("category_name")))


# ------------------------------------------------------------ daily/monthly ---
def daily_sales(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_date", "currency").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"), *_sums(*MONEY))


def daily_sales_by_currency(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders, lines, units and money per order date and currency."""
    return daily_sales(G.priced_lines_df(spark, raw_root))


def monthly_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    agg = fact.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
                       "category_code", "currency").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").alias("total_amount"), F.count_distinct("customer_id").alias("customers"))
    return (agg.join(category_names(dim_product), "category_code", "left")
            .select("order_year", "order_month", "category_code", "currency", "category_name",
                    "lines", "units", "total_amount", "customers"))


def monthly_sales_by_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly lines, units, revenue and buyers per category and currency."""
    dp = G.dim_product_df(spark, raw_root)
    return monthly_by_category(G.build_fact_order_items(S.silver_lines_df(spark, raw_root), dp), dp)


def _with_period_keys(fact: DataFrame) -> DataFrame:
    return fact.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})


def year_over_year(fact: DataFrame) -> DataFrame:
    keys = ["category_code", "currency", "order_year", "order_month"]
    cur = stable(_with_period_keys(fact).groupBy(*keys).agg(F.sum("total_amount").alias("total_amount")))
    prior = cur.select(F.col("category_code").alias("_c"), F.col("currency").alias("_cur"),
                       (F.col("order_year") + 1).alias("_y"), F.col("order_month").alias("_m"),
                       F.col("total_amount").alias("_prior"))
    j = cur.join(prior, F.col("category_code").eqNullSafe(F.col("_c")) & (F.col("currency") == F.col("_cur"))
                 & (F.col("order_year") == F.col("_y")) & (F.col("order_month") == F.col("_m")), "left")
    prior_total = F.coalesce(F.col("_prior"), F.lit(0).cast("decimal(28,2)"))
    return j.select(*keys, "total_amount", prior_total.alias("prior_year_total"),
                    _ratio(F.col("total_amount") - prior_total, prior_total).alias("yoy_growth"))


def year_over_year_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each month's revenue against the same month a year earlier, per category and currency."""
    return year_over_year(G.fact_df(spark, raw_root))


def week_over_week(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per ISO week against the preceding ISO week (lines without a calendar row left out)."""
    # The calendar is a fixed-size reference feed, so it is broadcast.
    dates = F.broadcast(dim_date.select("date_key", "iso_year", "week_of_year", "date"))
    j = fact.join(dates, "date_key")
    # The Monday that starts the ISO week identifies the week; the previous week starts 7 days earlier.
    j = j.withColumn("_monday", F.date_sub(F.col("date"), F.weekday("date")))
    keys = ["category_code", "currency", "iso_year", "week_of_year"]
    cur = stable(j.groupBy(*keys, "_monday").agg(F.sum("total_amount").alias("total_amount")))
    prev = cur.select(F.col("category_code").alias("_c"), F.col("currency").alias("_cur"),
                      F.date_add(F.col("_monday"), 7).alias("_next"), F.col("total_amount").alias("_prev"))
    out = cur.join(prev, F.col("category_code").eqNullSafe(F.col("_c")) & (F.col("currency") == F.col("_cur"))
                   & (F.col("_monday") == F.col("_next")), "left")
    prev_total = F.coalesce(F.col("_prev"), F.lit(0).cast("decimal(28,2)"))
    return out.select(*keys, "total_amount", prev_total.alias("prev_total"),
                      _ratio(F.col("total_amount") - prev_total, prev_total).alias("growth"))


def category_growth_wow(spark: SparkSession, raw_root: str) -> DataFrame:
    """Week-over-week revenue growth per category and currency on ISO weeks."""
    return week_over_week(G.fact_df(spark, raw_root), G.dim_date_df(spark, raw_root))


# --------------------------------------------------------------- calendars ---
def weekday_pattern(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    dates = dim_date.select("date_key", "day_name")
    # Order-level totals per day, computed once and used for the sales and the currencies.
    pre = stable(fact.groupBy("date_key", "currency", "order_id").agg(F.sum("total_amount").alias("t")))
    sales = (pre.join(F.broadcast(dates), "date_key")
             .groupBy("day_name", "currency")
             .agg(F.count_distinct("order_id").alias("orders"), F.sum("t").alias("total_amount")))
    days = dim_date.groupBy("day_name").agg(F.count(F.lit(1)).alias("calendar_days"))
    grid = (pre.select("currency").distinct()
            .select("currency", F.explode(F.array(*[F.lit(d) for d in WEEKDAYS])).alias("day_name")))
    out = (grid.join(F.broadcast(days), "day_name", "left")
           .join(sales, ["day_name", "currency"], "left"))
    total = F.coalesce("total_amount", F.lit(0).cast("decimal(28,2)"))
    cal = F.coalesce("calendar_days", F.lit(0)).cast("bigint")
    return out.select("day_name", "currency", cal.alias("calendar_days"),
                      F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                      total.alias("total_amount"), _ratio(total, cal).alias("avg_total_per_day"))


def weekday_sales_pattern(spark: SparkSession, raw_root: str) -> DataFrame:
    """Revenue by weekday per currency, averaged over the calendar days of that weekday."""
    return weekday_pattern(G.priced_lines_df(spark, raw_root), G.dim_date_df(spark, raw_root))


def moving_average_7d(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per currency and calendar day: day revenue, 7-day total and mean (missing days are 0)."""
    daily = stable(fact.groupBy("currency", F.col("order_date").alias("date")).agg(
        F.sum("total_amount").alias("day_total")))
    # One row holding the currencies and the calendar's span; exploded into the day grid.
    span = (daily.select("currency", F.lit(None).cast("date").alias("date"))
            .unionByName(calendar.select(F.lit(None).cast("string").alias("currency"), "date"))
            .agg(F.collect_set("currency").alias("cur"), F.min("date").alias("lo"), F.max("date").alias("hi")))
    grid = (span.select(F.explode("cur").alias("currency"), "lo", "hi")
            .select("currency", F.explode(F.sequence("lo", "hi")).alias("date"))
            .join(F.broadcast(calendar.select("date")), "date"))
    days = grid.join(daily, ["currency", "date"], "left").withColumn(
        "day_total", F.coalesce("day_total", F.lit(0).cast("decimal(28,2)")))
    w = Window.partitionBy("currency").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    total_7d = F.sum("day_total").over(w).cast("decimal(28,2)")
    return days.select("currency", "date", "day_total", total_7d.alias("total_7d")).withColumn(
        "avg_7d", F.col("total_7d").cast("double") / 7)


def moving_avg_7d_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    """Seven-day moving revenue per currency over every calendar day."""
    return moving_average_7d(G.priced_lines_df(spark, raw_root), S.silver_date_df(spark, raw_root))


# ------------------------------------------------------------ dimensions ---
def by_brand(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    # Reduce to (product, currency, customer) before meeting the product dimension.
    pre = fact.groupBy("product_id", "currency", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("total_amount"))
    brands = dim_product.select(F.col("product_id").alias("_pid"), "brand_code", "brand_name")
    j = pre.join(brands, F.col("product_id") == F.col("_pid"), "left")
    return j.groupBy("brand_code", "currency").agg(
        F.max("brand_name").alias("brand_name"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
        F.count_distinct("customer_id").alias("customers"), F.count_distinct("product_id").alias("products"))


def sales_by_brand(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lines, units, revenue and reach per brand and currency."""
    return by_brand(G.priced_lines_df(spark, raw_root), G.dim_product_df(spark, raw_root))


def brand_share(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    # One row per product and currency meets the dimension, however busy the product.
    pre = lines.groupBy("currency", "product_id").agg(F.sum("total_amount").alias("t"))
    brands = dim_product.select(F.col("product_id").alias("_pid"), "category_code", "brand_code")
    per_brand = (pre.join(brands, F.col("product_id") == F.col("_pid"), "left")
                 .groupBy("category_code", "currency", "brand_code")
                 .agg(F.sum("t").cast("decimal(28,2)").alias("total_amount")))
    cat = Window.partitionBy("category_code", "currency")
    ranked = per_brand.withColumn("_cat_total", F.sum("total_amount").over(cat)).withColumn(
        "rank", F.row_number().over(cat.orderBy(F.col("total_amount").desc(),
                                                F.col("brand_code").asc_nulls_last())))
    return ranked.select("category_code", "currency", "brand_code", "total_amount",
                         _ratio("total_amount", "_cat_total").alias("share"), "rank")


def brand_share_within_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each brand's share of its category's revenue per currency."""
    return brand_share(G.priced_lines_df(spark, raw_root), G.dim_product_df(spark, raw_root))


def by_country_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    pre = fact.groupBy("customer_id", "currency", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("total_amount"))
    geo = dim_customer.select(F.col("customer_id").alias("_cid"), "country_code", "state")
    j = pre.join(geo, F.col("customer_id") == F.col("_cid"), "left")
    j = j.withColumns({"country_code": F.coalesce("country_code", F.lit("Unknown")),
                       "state": F.when(F.col("_cid").isNull(), F.lit("Unknown")).otherwise(F.col("state"))})
    return j.groupBy("country_code", "state", "currency").agg(
        F.count_distinct("customer_id").alias("customers"), F.count_distinct("order_id").alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"))


def sales_by_country_state(spark: SparkSession, raw_root: str) -> DataFrame:
    """Buyers, orders, lines and revenue by customer country, state and currency."""
    return by_country_state(G.priced_lines_df(spark, raw_root), G.dim_customer_df(spark, raw_root))


def discount_depth(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("category_code", "currency").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("discount_pct") > 0).alias("discounted_lines"),
        F.sum("gross_amount").alias("gross_amount"), F.sum("discount_amount").alias("discount_amount"),
        F.max("discount_pct").alias("max_discount_pct"))
    return agg.select("category_code", "currency", "lines", "discounted_lines", "gross_amount",
                      "discount_amount", _ratio("discount_amount", "gross_amount").alias("discount_rate"),
                      "max_discount_pct")


def discount_depth_by_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """How often and how deeply discounts cut revenue per category and currency."""
    return discount_depth(G.fact_df(spark, raw_root))


def coupon_usage(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("coupon_code", "currency").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("gross_amount").alias("gross_amount"), F.sum("discount_amount").alias("discount_amount"),
        F.sum("total_amount").alias("total_amount"))
    return agg.withColumn("discount_rate", _ratio("discount_amount", "gross_amount"))


def coupon_usage_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders, lines and discount cost per coupon code and currency."""
    return coupon_usage(G.priced_lines_df(spark, raw_root))


def average_order_value(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("channel", "currency").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("total_amount").alias("revenue"))
    return agg.withColumn("aov", _ratio("revenue", "orders"))


def average_order_value_by_channel(spark: SparkSession, raw_root: str) -> DataFrame:
    """Average order value per channel and currency."""
    return average_order_value(G.priced_lines_df(spark, raw_root))


def channel_mix(lines: DataFrame) -> DataFrame:
    pre = stable(lines.groupBy(F.trunc("order_date", "month").alias("month"), "channel", "order_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    per = pre.groupBy("month", "channel").agg(F.count(F.lit(1)).alias("orders"),
                                              F.sum("n").cast("bigint").alias("lines"))
    month = pre.groupBy("month").agg(F.count_distinct("order_id").alias("_month_orders"))
    return (per.join(month, "month")
            .select("month", "channel", "orders", "lines", _ratio("orders", "_month_orders").alias("order_share")))


def channel_mix_monthly(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly share of orders and lines per sales channel."""
    return channel_mix(S.silver_lines_df(spark, raw_root))


# ------------------------------------------------------------------- top-k ---
def top_products(lines: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    # Orders are counted in two steps, so a busy product's lines are combined by order first.
    orders = lines.groupBy("currency", "product_id", "order_id").agg(
        F.sum("total_amount").alias("total_amount"), F.sum("quantity").alias("units"))
    products = orders.groupBy("currency", "product_id").agg(
        F.sum("total_amount").alias("total_amount"), F.sum("units").cast("bigint").alias("units"),
        F.count("order_id").alias("orders"))
    per = G.with_category(products, dim_product)
    ranked = top_k(per, ["category_code", "currency"],
                   [F.col("total_amount").desc(), F.col("product_id").asc()], k, salt_col="product_id")
    return ranked.select("category_code", "currency", "rank", "product_id", "total_amount", "units", "orders")


def top_products_per_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """The ten best-selling products by revenue per category and currency."""
    return top_products(G.priced_lines_df(spark, raw_root), G.dim_product_df(spark, raw_root))


def top_customers(fact: DataFrame, k: int = 100) -> DataFrame:
    per = stable(fact.groupBy("currency", "customer_id").agg(
        F.sum("total_amount").alias("total_amount"), F.count_distinct("order_id").alias("orders")))
    totals = per.groupBy("currency").agg(F.sum("total_amount").alias("_cur_total"))
    ranked = top_k(per, ["currency"], [F.col("total_amount").desc(), F.col("customer_id").asc()], k,
                   salt_col="customer_id")
    return (ranked.join(totals, "currency")
            .select("currency", "rank", "customer_id", "total_amount", "orders",
                    _ratio("total_amount", "_cur_total").alias("share")))


def top_customers_by_spend(spark: SparkSession, raw_root: str) -> DataFrame:
    """The hundred highest-spending customers per currency with their share of revenue."""
    return top_customers(G.priced_lines_df(spark, raw_root))


# ------------------------------------------------------------ order values ---
def order_values(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_id", "currency").agg(F.sum("total_amount").alias("order_value"))


def order_value_percentiles_of(fact: DataFrame) -> DataFrame:
    pct = exact_percentiles(order_values(fact), ["currency"], "order_value", [50, 90, 99], ["p50", "p90", "p99"])
    return pct.select("currency", F.col("n").cast("bigint").alias("orders"), "p50", "p90", "p99", "max_value")


def order_value_percentiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Exact nearest-rank percentiles (50, 90, 99) of order value per currency."""
    return order_value_percentiles_of(G.priced_lines_df(spark, raw_root))


def approx_order_value_quantiles_of(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One-pass mergeable quantile sketch per currency (rank error about 1/accuracy)."""
    vals = order_values(fact).withColumn("v", F.col("order_value").cast("double"))
    q = vals.groupBy("currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("currency", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_order_value_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate percentiles of order value per currency in one pass."""
    return approx_order_value_quantiles_of(G.priced_lines_df(spark, raw_root))


def approx_distinct_customers(lines: DataFrame, log_registers: int = 12) -> DataFrame:
    """Exact line counts and HyperLogLog estimates of distinct buyers per day and currency.

    The sketch keeps small sets exactly, so a day with few buyers is not off by one.
    """
    return lines.groupBy("order_date", "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_registers)).cast("double").alias("est_customers"))


def approx_distinct_customers_daily(spark: SparkSession, raw_root: str) -> DataFrame:
    """Estimated distinct buyers per day and currency (relative error well under 5%)."""
    return approx_distinct_customers(S.silver_lines_df(spark, raw_root))
