"""The order-line fact in files that answer filters by customer and by order date.

Lines are cut into bands of equal size by customer, and each band into files of equal
size by order date. A customer lies in one band and a date in about one file of each
band, so either filter opens few files. A small table of each file's ranges tells
which ones, before any of them is opened.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans import gold as G
from stratum.session import stable
from stratum.sinks.tables import Lakehouse

CLUSTERED_FACT = "fact_order_items_clustered"
FILE_RANGES = "fact_order_items_ranges"
SAMPLED = 20_000  # lines that the limits between bands are taken from


def _tie() -> Column:
    """A number from 0 to 1 that splits the lines of one customer or day evenly and always alike."""
    return F.pmod(F.xxhash64("order_id", "item_seq"), F.lit(1 << 30)) / (1 << 30)


def with_file_number(fact: DataFrame, files: int) -> DataFrame:
    """Add ``file_no``, 1 to ``files``. ``files`` should have a divisor near its square root."""
    bands = next(k for k in range(math.isqrt(files), 0, -1) if files % k == 0)
    each = files // bands
    fact = fact.withColumn("tie", _tie())
    # The customers of lines chosen by hash: their quantiles are within about 1 % of those of all lines.
    sample = fact.orderBy("tie", "order_id", "item_seq").limit(SAMPLED).select("customer_id", F.xxhash64("item_seq", "order_id").alias("x"))
    ranked = sorted((r.customer_id or "", r.x) for r in sample.collect())
    limits = [ranked[len(ranked) * k // bands] for k in range(1, bands)] if ranked else []
    own = F.struct(F.coalesce("customer_id", F.lit("")).alias("customer_id"), F.xxhash64("item_seq", "order_id").alias("x"))
    band = sum(((own >= F.struct(F.lit(c).alias("customer_id"), F.lit(x).cast("long").alias("x"))).cast("int") for c, x in limits), F.lit(0))
    placed = fact.withColumn("band", band).withColumn("day", F.coalesce(F.unix_date("order_date"), F.lit(0)) + F.col("tie"))
    if each == 1:
        return placed.withColumn("file_no", F.col("band") + 1).drop("tie", "band", "day")
    shares = [k / each for k in range(1, each)]
    days = placed.groupBy("band").agg(F.percentile_approx("day", shares, 10_000).alias("limits"))
    later = F.size(F.filter("limits", lambda limit: limit < F.col("day")))
    return (placed.join(F.broadcast(days), "band")  # one row for each band
            .withColumn("file_no", F.col("band") * each + later + 1).drop("tie", "band", "day", "limits"))


def write_clustered_fact(lake: Lakehouse, fact: DataFrame, files: int = 64) -> DataFrame:
    """Write the fact to ``files`` files, and the table of their ranges, which is returned."""
    placed = with_file_number(stable(fact), files)
    table = lake.publish(placed.repartition(files, "file_no"), G.GOLD, CLUSTERED_FACT, merge_schema=False, partition_by=["file_no"])
    ranges = table.groupBy("file_no").agg(
        F.count(F.lit(1)).alias("lines"), F.min("customer_id").alias("min_customer_id"), F.max("customer_id").alias("max_customer_id"),
        F.min("order_date").alias("min_order_date"), F.max("order_date").alias("max_order_date"))
    return lake.publish(ranges, G.GOLD, FILE_RANGES, merge_schema=False)


def read_clustered_fact(lake: Lakehouse, customer_id: str | None = None, order_date: date | None = None) -> DataFrame:
    """The fact's lines of a customer, of a day, or of both, from the files whose ranges hold them."""
    rows, ranges = lake.read(G.GOLD, CLUSTERED_FACT), lake.read(G.GOLD, FILE_RANGES)
    for column, value in (("customer_id", customer_id), ("order_date", order_date)):
        if value is not None:
            rows = rows.where(F.col(column) == F.lit(value))
            ranges = ranges.where(F.lit(value).between(F.col(f"min_{column}"), F.col(f"max_{column}")))
    return rows.where(F.col("file_no").isin([r.file_no for r in ranges.select("file_no").collect()])).select(*G.FACT_COLUMNS)


def fact_clustered_layout(spark: SparkSession, raw_root: str) -> DataFrame:
    """What each file of the clustered fact holds (tables gold.fact_order_items_clustered and _ranges)."""
    ranges = write_clustered_fact(Lakehouse(spark), G.fact_df(spark, raw_root))
    return ranges.withColumn("file_no", F.col("file_no").cast("int"))
