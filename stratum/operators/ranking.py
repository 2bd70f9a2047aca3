"""Exact ranks, percentiles and per-group top-k that scale past one task.

A window over a whole group sorts that group in a single task, which breaks
when one group (a currency, a category) holds a large share of the rows.
These operators avoid that:

* ``value_ranks`` counts rows per distinct value, places the distinct values
  in log-scale bins, prefix-sums bin counts per group (few rows per group) and
  then prefix-sums values inside each bin (few rows per bin). Every window
  works on bounded input, and the result is exact.
* ``exact_percentiles`` reads nearest-rank percentiles off those prefix counts.
* ``top_k`` ranks first inside salted sub-groups and keeps at most k rows of
  each, then ranks the survivors per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from stratum.session import stable

BIN_RESOLUTION = 10_000  # bins per unit of ln(1 + |x|): about 0.01% relative width


def _numeric(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(col)).cast("double")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp")).cast("double")
    return F.col(col).cast("double")


def log_bin(x: Column) -> Column:
    """Monotone bin of a number: sign(x) * floor(ln(1 + |x|) * resolution)."""
    return (F.signum(x) * F.floor(F.log1p(F.abs(x)) * BIN_RESOLUTION)).cast("long")


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Per group and distinct non-null value: ``cnt`` rows with that value,
    ``n_below`` rows with a strictly smaller value and ``n_group`` rows in the group."""
    g = list(group_cols)
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("cnt")))
    # Read twice below; computed once.
    counts = stable(counts.withColumn("_bin", log_bin(_numeric(counts, value_col))))
    bins = counts.groupBy(*g, "_bin").agg(F.sum("cnt").alias("_bin_cnt"))
    by_bin = Window.partitionBy(*g).orderBy("_bin")
    bins = bins.select(
        *g, "_bin",
        F.coalesce(F.sum("_bin_cnt").over(by_bin.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before_bin"),
        F.sum("_bin_cnt").over(Window.partitionBy(*g)).alias("n_group"))
    inside = Window.partitionBy(*g, "_bin").orderBy(value_col)
    joined = counts.join(bins, [*g, "_bin"])
    return joined.select(
        *g, value_col, "cnt",
        (F.col("_before_bin") + F.coalesce(
            F.sum("cnt").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         ).alias("n_below"),
        "n_group")


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      percents: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Nearest-rank percentiles per group: with n values sorted ascending, the p-th
    percentile is the value at position ceil(p * n / 100). Also returns ``n`` and
    ``max_value``."""
    g = list(group_cols)
    ranks = value_ranks(df, g, value_col)
    aggs = [F.first("n_group").alias("n"), F.max(value_col).alias("max_value")]
    for p, name in zip(percents, names):
        k = F.ceil(F.lit(p) * F.col("n_group") / 100)
        hit = (F.col("n_below") < k) & (k <= F.col("n_below") + F.col("cnt"))
        aggs.append(F.max(F.when(hit, F.col(value_col))).alias(name))
    return ranks.groupBy(*g).agg(*aggs)


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          rank_name: str = "rank", salt_col: str | None = None, salt_buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (row_number, no gaps).

    Rows are first ranked within (group, salt) sub-groups, where the salt is a
    hash of ``salt_col``; at most k rows per sub-group survive, so the final
    ranking per group sees at most k * salt_buckets rows.
    """
    g = list(group_cols)
    if salt_col is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        w1 = Window.partitionBy(*g, salt).orderBy(*order)
        df = df.withColumn("_pre", F.row_number().over(w1)).where(F.col("_pre") <= k).drop("_pre")
    w2 = Window.partitionBy(*g).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= k)
