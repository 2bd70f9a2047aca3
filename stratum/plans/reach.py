"""Sales at every level of four dimensions, with exact numbers of orders and customers."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.plans import gold as G
from stratum.session import stable

DIMENSIONS = ["order_month", "category_code", "country_code", "channel"]


SUBSETS = [list(c) for size in range(len(DIMENSIONS) + 1) for c in combinations(DIMENSIONS, size)]
CELL = [*DIMENSIONS, "currency"]


def with_firsts(rows: DataFrame, key: str) -> DataFrame:
    """Add ``firsts``: bit i is set in one row for each key, currency and values of the i-th subset.

    Rows are shuffled by key once. Subsets that begin the same order of dimensions share its sort.
    """
    orders = [DIMENSIONS[i:] + DIMENSIONS[:i] for i in range(len(DIMENSIONS))]
    chosen = []
    for bit, subset in enumerate(SUBSETS):
        rest = [d for d in DIMENSIONS if d not in subset]
        at = next((k for k, o in enumerate(orders) if set(o[:len(subset)]) == set(subset)), len(orders) + bit)
        chosen.append((at, len(subset), bit, orders[at] if at < len(orders) else subset + rest))
    rows = rows.withColumn("firsts", F.lit(0))
    for _, size, bit, order in sorted(chosen):
        w = Window.partitionBy(key, "currency", *order[:size]).orderBy(*(order[size:] or [F.lit(0)]))
        first = F.col(key).isNotNull() & (F.row_number().over(w) == 1)
        rows = rows.withColumn("firsts", F.col("firsts") + F.when(first, 1 << bit).otherwise(0))
    return rows


def cube(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, units, money, orders and customers by every subset of ``DIMENSIONS`` and always by currency.

    Lines are first added up for each order within its dimensions. An order counts once in each
    group that it reaches, in the row marked as its first there, and so does a customer. Marks can be
    added up like lines, so all groups come from the totals of the finest cells, which are few
    however many orders there are.
    """
    countries = customers.select("customer_id", F.col("country_code").alias("known"))
    orders = (fact.groupBy(F.trunc("order_date", "month").alias("order_month"), "category_code", "customer_id", "channel", "currency", "order_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("total_amount").alias("t"))
              .join(countries, "customer_id", "left").withColumn("country_code", F.coalesce("known", F.lit("Unknown"))))
    orders = stable(orders.drop("known"))

    def marks(rows: DataFrame, key: str) -> DataFrame:
        found = F.array(*[F.sum(F.getbit("firsts", F.lit(bit)).cast("bigint")) for bit in range(len(SUBSETS))])
        sums = [F.sum(c).alias(c) for c in ("n", "q", "t") if c in rows.columns]
        return with_firsts(rows, key).groupBy(*CELL).agg(found.alias(key), *sums)

    cells = marks(orders.drop("customer_id"), "order_id").unionByName(
        marks(orders.select("customer_id", *CELL).distinct(), "customer_id"), allowMissingColumns=True)
    groups = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(SUBSETS) - 1))).alias("subset"))
    kept = [F.when(F.col("subset").isin([i for i, s in enumerate(SUBSETS) if d in s]), F.col(d)).alias(d) for d in DIMENSIONS]
    names = F.array(*[F.lit(",".join(s) or "all") for s in SUBSETS])
    return (groups.groupBy("subset", *kept, "currency")
            .agg(F.sum("n").alias("lines"), F.sum("q").cast("bigint").alias("units"), F.sum("t").cast("decimal(28,2)").alias("total_amount"),
                 F.sum(F.get("order_id", "subset")).alias("orders"), F.sum(F.get("customer_id", "subset")).alias("customers"))
            .select(F.get(names, "subset").alias("grouped_by"), *DIMENSIONS, "currency", "lines", "units", "total_amount", "orders", "customers"))


def sales_cube(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sales with exact reach by every subset of month, category, country and channel."""
    return cube(G.fact_df(spark, raw_root), G.dim_customer_df(spark, raw_root))
