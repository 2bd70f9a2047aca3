"""Market-basket analytics: product pairs with support, confidence and lift,
frequent itemsets of any size, and customer identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.text import clean_id, is_missing
from stratum.operators.graph import connected_components
from stratum.operators.itemsets import frequent_itemsets, item_counts
from stratum.plans import silver as S
from stratum.session import stable
from stratum.sources.readers import read_raw


def pair_affinity(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders."""
    lines = stable(lines.select("order_id", "product_id").distinct())
    n = lines.agg(F.count_distinct("order_id")).scalar()
    pairs = frequent_itemsets(lines, min_orders, basket="order_id", item="product_id", max_size=2)
    singles = item_counts(lines, basket="order_id", item="product_id")
    a = singles.select(F.col("i").alias("product_a"), F.col("orders").alias("_na"))
    b = singles.select(F.col("i").alias("product_b"), F.col("orders").alias("_nb"))
    p = pairs.select(F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"),
                     F.col("orders").alias("pair_orders"))
    j = p.join(a, "product_a").join(b, "product_b")
    po = F.col("pair_orders").cast("double")
    return j.select("product_a", "product_b", "pair_orders", (po / n).alias("support"),
                    (po / F.col("_na")).alias("confidence_a_b"), (po / F.col("_nb")).alias("confidence_b_a"),
                    (po * n / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift"))


def product_pair_affinity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Cross-selling pairs with support, confidence and lift (minimum 3 orders)."""
    return pair_affinity(S.silver_lines_df(spark, raw_root))


def itemsets(lines: DataFrame, min_orders: int = 20) -> DataFrame:
    lines = stable(lines.select("order_id", "product_id").distinct())
    n = lines.agg(F.count_distinct("order_id")).scalar()
    sets = frequent_itemsets(lines, min_orders, basket="order_id", item="product_id")
    return sets.select(F.array_join("items", ",").alias("itemset"), "size", "orders",
                       (F.col("orders") / n).cast("double").alias("support"))


def frequent_product_sets(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every product set of size two or more bought together in at least 20 orders."""
    return itemsets(S.silver_lines_df(spark, raw_root))


def phone_match_key(phone: F.Column) -> F.Column:
    """Last 10 digits of a phone's digits (all of them if fewer)."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) > 10, F.substring(digits, -10, 10)).otherwise(digits)


def identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Customer ids linked, directly or through a chain, by phone numbers they used."""
    edges = (raw_customers.where(~is_missing("customer_id") & ~is_missing("phone"))
             .select(clean_id("customer_id").alias("entity"), phone_match_key(F.col("phone")).alias("key"))
             .where(F.length("key") >= 7))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select(F.col("entity").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"))


def customer_identity_clusters(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer accounts connected through shared phone numbers, across all extracts."""
    return identity_clusters(read_raw(spark, raw_root, "raw_customers"))
