"""Product analytics: prices, outliers, catalog profile, never-sold items, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.ranking import exact_percentiles
from stratum.plans import gold as G
from stratum.plans import silver as S
from stratum.session import stable


def price_history(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("product_id", "currency", "unit_price").agg(
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"))
    # A product's distinct prices per currency are few, so this window is small.
    w = Window.partitionBy("product_id", "currency").orderBy("first_date", "unit_price")
    return per.withColumn("price_rank", F.row_number().over(w))


def product_price_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each price point a product sold at per currency, with the period it was seen."""
    return price_history(S.silver_lines_df(spark, raw_root))


def outliers(lines: DataFrame) -> DataFrame:
    """Lines priced below half or above twice the lower median of their product and currency."""
    lines = stable(lines.select("order_id", "item_seq", "product_id", "currency", "unit_price"))
    med = exact_percentiles(lines, ["product_id", "currency"], "unit_price", [50], ["median_price"])
    j = lines.join(med.select("product_id", "currency", "median_price"), ["product_id", "currency"])
    p, m = F.col("unit_price"), F.col("median_price")
    return (j.where((m > 0) & ((p < m / 2) | (p > m * 2)))
            .select("order_id", "item_seq", "product_id", "currency", "unit_price",
                    m.cast("decimal(18,2)").alias("median_price"),
                    (p.cast("double") / m.cast("double")).alias("ratio")))


def price_outliers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order lines priced far from the usual price of the same product and currency."""
    return outliers(S.silver_lines_df(spark, raw_root))


def dimension_profile(dim_product: DataFrame) -> DataFrame:
    vol = F.col("length_cm") * F.col("width_cm") * F.col("height_cm")
    return dim_product.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("products"), F.count("weight_g").alias("with_weight"),
        F.avg("weight_g").alias("avg_weight_g"), F.min("weight_g").alias("min_weight_g"),
        F.max("weight_g").alias("max_weight_g"), F.count(vol).alias("with_volume"),
        F.avg(vol).alias("avg_volume_cm3"))


def product_dimension_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per category: products with weights and sizes, and their ranges."""
    return dimension_profile(G.dim_product_df(spark, raw_root))


def never_sold(products: DataFrame, lines: DataFrame) -> DataFrame:
    sold = lines.select("product_id").distinct()
    return products.join(sold, "product_id", "left_anti").select("product_id", "brand_code", "category_code")


def products_never_sold(spark: SparkSession, raw_root: str) -> DataFrame:
    """Catalog products that appear in no valid order line."""
    return never_sold(S.silver_products_df(spark, raw_root), S.silver_lines_df(spark, raw_root))


def hot_keys(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k customers and k products with the most lines, and their share of all lines."""
    lines = stable(lines.select("customer_id", "product_id"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    parts = []
    for key_type, col in (("customer", "customer_id"), ("product", "product_id")):
        counts = lines.groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("lines"))
        top = counts.orderBy(F.col("lines").desc(), F.col("key_value").asc()).limit(k)
        parts.append(top.select(F.lit(key_type).alias("key_type"), "key_value", "lines"))
    both = parts[0].unionByName(parts[1])
    w = Window.partitionBy("key_type").orderBy(F.col("lines").desc(), F.col("key_value").asc())
    return both.select("key_type", F.row_number().over(w).alias("rank"), "key_value", "lines",
                       (F.col("lines") / total).cast("double").alias("share"))


def hot_key_share(spark: SparkSession, raw_root: str) -> DataFrame:
    """Skew report: the busiest customers and products and their share of all lines."""
    return hot_keys(S.silver_lines_df(spark, raw_root))


def heavy_hitters(lines: DataFrame, support: float = 0.005, above: float = 0.01) -> DataFrame:
    """Products carrying the largest share of lines, without counting every product.

    Pass 1 (``freqItems``) keeps a bounded summary per task and returns a
    candidate set holding every product above ``support``, at most about
    1/support items. Pass 2 counts only the candidates (a broadcast of that
    bounded set) and reports all above ``above``; fewer than 1/above can be.
    """
    lines = stable(lines.select("product_id"))
    cand = lines.stat.freqItems(["product_id"], support)
    cand = cand.select(F.explode("product_id_freqItems").alias("product_id")).where(F.col("product_id").isNotNull())
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = (lines.join(F.broadcast(cand), "product_id", "left_semi")
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    return (counts.select("product_id", (F.col("n") / total).cast("double").alias("est_share"))
            .where(F.col("est_share") > above).orderBy(F.col("est_share").desc(), "product_id"))


def heavy_hitter_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every product with more than 1% of all lines, the busiest first."""
    return heavy_hitters(S.silver_lines_df(spark, raw_root))
