"""Frequent itemsets over baskets, grown level by level (Apriori).

Level 1 counts baskets per item. Level k extends, inside each basket, every
frequent (k-1)-set with the basket's larger frequent items, counts baskets per
candidate and keeps candidates meeting the minimum. Only sets that are already
frequent are extended, and only with items that are frequent on their own, so
the work follows the size of the answer. Each level's occurrences are
stored; one very large basket is spread over tasks by adaptive skew
handling of the basket join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import stable


def item_counts(baskets: DataFrame, basket: str = "basket", item: str = "item") -> DataFrame:
    """Baskets holding each item (repeats of an item in one basket count once)."""
    return (baskets.select(F.col(basket).alias("b"), F.col(item).alias("i")).distinct()
            .groupBy("i").agg(F.count(F.lit(1)).alias("orders")))


def frequent_itemsets(baskets: DataFrame, min_count: int, basket: str = "basket", item: str = "item",
                      max_size: int | None = None) -> DataFrame:
    """Every set of two or more items contained in at least ``min_count`` baskets.

    Returns (items array sorted ascending, size, orders).
    """
    lines = (baskets.select(F.col(basket).alias("b"), F.col(item).alias("i"))
             .where(F.col("i").isNotNull()).distinct())
    frequent = lines.groupBy("i").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    lines = stable(lines.join(frequent.select("i"), "i", "left_semi"))
    occ = lines.select("b", F.array("i").alias("items"), F.col("i").alias("last"))
    found = []
    size = 1
    while max_size is None or size < max_size:
        size += 1
        ext = lines.select("b", F.col("i").alias("nxt"))
        cand = (occ.join(ext, "b").where(F.col("nxt") > F.col("last"))
                .select("b", F.concat("items", F.array("nxt")).alias("items"), F.col("nxt").alias("last")))
        counts = stable(cand.groupBy("items").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_count))
        if counts.limit(1).count() == 0:
            break
        found.append(counts.withColumn("size", F.lit(size)))
        occ = stable(cand.join(counts.select("items"), "items", "left_semi"))
    if not found:
        return lines.sparkSession.createDataFrame([], "items array<string>, size int, orders bigint")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select("items", F.col("size").cast("int"), "orders")
