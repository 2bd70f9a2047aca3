"""Trained models over the order history: customer segments, repeat-purchase
propensity and a daily demand forecast. Features are built with Spark
aggregations; models are Spark ML estimators, so training and scoring run on
the cluster."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans import gold as G
from stratum.plans import silver as S
from stratum.session import checkpoint_dir, stable

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- segments ---
def customer_features(fact: DataFrame) -> DataFrame:
    """Per customer: recency, frequency, currency-neutral spend and basket size.

    Spend is a customer's total in each currency, turned into a z-score of
    log spend within that currency (money is never converted), then averaged
    over the customer's currencies.
    """
    fact = stable(fact.select("customer_id", "currency", "order_id", "order_date", "quantity", "total_amount"))
    as_of = fact.agg(F.max("order_date")).scalar()
    per_cur = fact.groupBy("customer_id", "currency").agg(F.sum("total_amount").alias("spend"))
    per_cur = per_cur.withColumn("ls", F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0))))
    stats = per_cur.groupBy("currency").agg(F.avg("ls").alias("mu"), F.stddev_pop("ls").alias("sd"))
    per_cur = per_cur.join(stats, "currency").withColumn(
        "z", F.when(F.col("sd") > 0, (F.col("ls") - F.col("mu")) / F.col("sd")).otherwise(F.lit(0.0)))
    spend = per_cur.groupBy("customer_id").agg(F.avg("z").alias("spend_score"))
    orders = fact.groupBy("customer_id", "order_id").agg(F.count(F.lit(1)).alias("l"), F.sum("quantity").alias("u"))
    basket = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("frequency"),
                                              F.avg("l").alias("avg_basket_lines"), F.avg("u").alias("avg_basket_units"))
    last = fact.groupBy("customer_id").agg(F.datediff(as_of, F.max("order_date")).alias("recency_days"))
    return last.join(basket, "customer_id").join(spend, "customer_id")


def segments(fact: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """K-means segments on standardised recency, log frequency, spend score and basket size."""
    # Features are small (one row per customer); checkpoint them so the model's
    # passes do not recompute them from the order lines.
    checkpoint_dir(fact.sparkSession)
    feats = customer_features(fact).withColumn("log_frequency", F.log1p("frequency")).checkpoint()
    inputs = ["recency_days", "log_frequency", "spend_score", "avg_basket_lines", "avg_basket_units"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("segment").cast("int"), "recency_days", "frequency", "spend_score",
        "avg_basket_lines", "avg_basket_units")


def customer_segments_kmeans(spark: SparkSession, raw_root: str) -> DataFrame:
    """Behavioural customer segments from a k-means model (k = 5), with each customer's country
    (null for buyers whom no customer extract lists)."""
    customers = G.dim_customer_df(spark, raw_root).select("customer_id", "country_code", "country")
    return segments(G.priced_lines_df(spark, raw_root)).join(customers, "customer_id", "left")


# -------------------------------------------------------------- propensity ---
def history_features(lines: DataFrame, cutoff) -> DataFrame:
    """Features of every customer with an order on or before ``cutoff``."""
    past = lines.where(F.col("order_date") <= cutoff)
    orders = past.groupBy("customer_id", "order_id").agg(F.min("order_date").alias("d"), F.count(F.lit(1)).alias("l"))
    recent = F.col("d") > F.date_sub(cutoff, 90)
    return orders.groupBy("customer_id").agg(
        F.datediff(cutoff, F.max("d")).alias("recency_days"),
        F.datediff(cutoff, F.min("d")).alias("tenure_days"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(recent).alias("orders_90d"),
        F.avg("l").alias("avg_lines"))


def labelled(lines: DataFrame, cutoff, horizon_days: int = 90) -> DataFrame:
    """Features at ``cutoff`` and whether the customer ordered in the next ``horizon_days``."""
    feats = history_features(lines, cutoff)
    future = (lines.where((F.col("order_date") > cutoff) & (F.col("order_date") <= F.date_add(cutoff, horizon_days)))
              .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    return feats.join(future, "customer_id", "left").fillna({"label": 0.0})


PROPENSITY_INPUTS = ["recency_days", "tenure_days", "orders", "orders_90d", "avg_lines"]


def propensity_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="country_code", outputCol="country_no", handleInvalid="keep"),
        OneHotEncoder(inputCol="country_no", outputCol="country"),
        VectorAssembler(inputCols=[*PROPENSITY_INPUTS, "country"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def propensity(lines: DataFrame, customers: DataFrame, horizon_days: int = 90) -> tuple[DataFrame, float]:
    """Probability of ordering within ``horizon_days`` after the latest order date, from
    the order history and the customer's country (``customers``: customer_id, country_code).

    The model trains on customers as of two horizons before the end (labels
    from the following horizon), is checked on the next horizon, whose outcome
    is also known (area under ROC returned), and then scores everyone as of
    the latest order date.
    """
    lines = stable(lines.select("customer_id", "order_id", "order_date"))
    end = lines.agg(F.max("order_date")).first()[0]
    from datetime import timedelta

    train_cut, check_cut = end - timedelta(days=2 * horizon_days), end - timedelta(days=horizon_days)
    checkpoint_dir(lines.sparkSession)
    countries = stable(customers.select("customer_id", "country_code"))

    def with_country(features: DataFrame) -> DataFrame:
        return features.join(countries, "customer_id", "left").fillna({"country_code": "Unknown"})

    train = with_country(labelled(lines, F.lit(train_cut), horizon_days)).checkpoint()
    model = propensity_pipeline().fit(train)
    held_out = model.transform(with_country(labelled(lines, F.lit(check_cut), horizon_days)))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(held_out)
    log.info("repeat-purchase model: held-out area under ROC %.3f", auc)
    scored = model.transform(with_country(history_features(lines, F.lit(end))))
    out = scored.select("customer_id", "country_code", *PROPENSITY_INPUTS,
                        vector_to_array("probability")[1].alias("probability"))
    return out, auc


def repeat_purchase_propensity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each buying customer's probability of ordering again within 90 days.
    Placeholder dates outside the calendar do not count as orders."""
    return propensity(calendar_lines(spark, raw_root), G.dim_customer_df(spark, raw_root))[0]


def calendar_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean order lines of days that the calendar holds."""
    days = S.silver_date_df(spark, raw_root).select(F.col("date").alias("order_date"))
    return S.silver_lines_df(spark, raw_root).join(F.broadcast(days), "order_date", "left_semi")


# ---------------------------------------------------------------- forecast ---
SERIES = ["category_code", "currency"]


def daily_units(fact: DataFrame) -> DataFrame:
    """Units per series and day (small; computed once and reused)."""
    return stable(fact.groupBy(*SERIES, "order_date").agg(F.sum("quantity").alias("units")))


def _series_days(series: DataFrame, first, last) -> DataFrame:
    """Every day from ``first`` to ``last`` for every series (bounded by the window length)."""
    return series.select(*SERIES, F.explode(F.sequence(first, last)).alias("order_date"))


def weekday_profile(units: DataFrame, end, weeks: int = 8, statistic: str = "mean") -> DataFrame:
    """Typical daily units per series and weekday over the ``weeks`` weeks ending on
    ``end`` (mean by default, which keeps the month's total unbiased; the median
    lowers daily error when demand is spiky); days without sales count as 0."""
    first = F.date_sub(end, 7 * weeks - 1)
    hist = units.where((F.col("order_date") >= first) & (F.col("order_date") <= end))
    series = units.where(F.col("order_date") <= end).select(*SERIES).distinct()
    filled = _series_days(series, first, end).join(hist, [*SERIES, "order_date"], "left").fillna({"units": 0})
    stat = F.median("units") if statistic == "median" else F.avg("units")
    return filled.groupBy(*SERIES, F.dayofweek("order_date").alias("dow")).agg(stat.alias("typical_units"))


def seasonal_change(units: DataFrame, end, month_start, weeks: int) -> F.Column:
    """Daily units of the same month a year earlier, relative to the ``weeks`` weeks a year before
    ``end``. Taken over all series, as single ones are sparse; 1 where that history is missing."""
    day, last = F.col("order_date"), F.date_sub(end, 364)
    first = F.date_sub(last, 7 * weeks - 1)
    begin, stop = F.add_months(month_start, -12), F.add_months(month_start, -11)
    before = F.sum(F.when(day.between(first, last), F.col("units"))) / (7 * weeks)
    month = F.sum(F.when((day >= begin) & (day < stop), F.col("units"))) / F.max(F.datediff(stop, begin))
    known = F.count_if(day.between(first, F.date_add(first, 6))) > 0
    return units.agg(F.coalesce(F.when(known & (before > 0), month / before), F.lit(1.0)).cast("double")).scalar()


def forecast_month(units: DataFrame, end, month_start, weeks: int = 8, statistic: str = "mean", seasonal: bool = True) -> DataFrame:
    """Daily forecast for the month starting ``month_start`` from history up to ``end``:
    each day gets its series' typical units for that weekday, scaled by last year's
    change towards that month if ``seasonal``."""
    profile = weekday_profile(units, end, weeks, statistic)
    series = profile.select(*SERIES).distinct()
    month_end = F.date_sub(F.add_months(month_start, 1), 1)
    days = _series_days(series, month_start, month_end).withColumn("dow", F.dayofweek("order_date"))
    change = seasonal_change(units, end, month_start, weeks) if seasonal else F.lit(1.0)
    return (days.join(profile, [*SERIES, "dow"], "left")
            .select(*SERIES, F.col("order_date").alias("forecast_date"),
                    (F.coalesce("typical_units", F.lit(0.0)).cast("double") * change).alias("forecast_units")))


def demand_forecast(fact: DataFrame) -> DataFrame:
    """Forecast for every day of the month after the latest order date."""
    units = daily_units(fact)
    end = units.agg(F.max("order_date")).scalar()
    return forecast_month(units, end, F.trunc(F.add_months(end, 1), "month"))


def forecast_backtest(fact: DataFrame, weeks: int = 8, statistic: str = "mean",
                      seasonal: bool = True, months_back: int = 1) -> tuple[float, float]:
    """Accuracy on the month ``months_back`` before the latest, trained only on the days before it:
    (weighted absolute percentage error of daily units, relative error of the month's total)."""
    units = daily_units(fact)
    end = units.agg(F.max("order_date")).first()[0]
    month_start = F.trunc(F.lit(end), "month")
    held = F.add_months(month_start, -months_back)
    pred = forecast_month(units, F.date_sub(held, 1), held, weeks, statistic, seasonal)
    actual = units.where((F.col("order_date") >= held) & (F.col("order_date") < F.add_months(held, 1)))
    j = pred.join(actual.withColumnRenamed("order_date", "forecast_date"), [*SERIES, "forecast_date"], "full")
    j = j.fillna({"units": 0, "forecast_units": 0.0})
    row = j.agg(F.sum(F.abs(F.col("units") - F.col("forecast_units"))).alias("err"),
                F.sum("units").alias("tot"), F.sum("forecast_units").alias("fc")).first()
    if not row.tot:
        return float("nan"), float("nan")
    return float(row.err) / float(row.tot), (float(row.fc) - float(row.tot)) / float(row.tot)


def daily_demand_forecast(spark: SparkSession, raw_root: str) -> DataFrame:
    """Next month's daily units per category and currency (weekday means of the last
    8 weeks, scaled by last year's season). Placeholder dates outside the calendar do not count."""
    days = S.silver_date_df(spark, raw_root).select(F.col("date").alias("order_date"))
    return demand_forecast(G.fact_df(spark, raw_root).join(F.broadcast(days), "order_date", "left_semi"))
