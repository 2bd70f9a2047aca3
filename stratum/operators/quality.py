"""Data-quality operators that return findings as DataFrames.

Each operator is one or two aggregations over the checked frame; none collects
rows to the driver. Rule checks emit one row per broken rule (an exploded
array of rule names), so a row that breaks nothing costs nothing downstream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.text import is_missing


def missing_counts(df: DataFrame, feed: str, columns: Sequence[str]) -> DataFrame:
    """(feed, column_name, total_rows, missing_rows) for each column, in one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[F.count_if(is_missing(c)).alias(f"m_{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', m_{i}" for i, c in enumerate(columns))
    return counts.select(F.lit(feed).alias("feed"), "total_rows",
                         F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, missing_rows)")
                         ).select("feed", "column_name", "total_rows", "missing_rows")


def repeated_keys(df: DataFrame, feed: str, key: Column, version_cols: Sequence[str]) -> DataFrame:
    """Keys on two or more rows, with how many distinct versions they carry."""
    versions = F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in version_cols]))
    return (df.where(key.isNotNull())
            .groupBy(key.alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"), versions.alias("versions"))
            .where(F.col("row_count") >= 2)
            .select(F.lit(feed).alias("feed"), "key_value", "row_count", "versions",
                    F.when(F.col("versions") == 1, "exact").otherwise("conflict").alias("kind")))


def orphans(child: DataFrame, child_col: Column, parent: DataFrame, parent_col: Column,
            relation: str) -> DataFrame:
    """Non-null child values absent from the parent key, with their row counts.

    The child is reduced to one row per value before the anti join, so a value
    carried by a large share of the rows is a single row at the join.
    """
    values = (child.where(child_col.isNotNull())
              .groupBy(child_col.cast("string").alias("child_value"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(parent_col.cast("string").alias("_parent")).where(F.col("_parent").isNotNull())
    return (values.join(keys, F.col("child_value") == F.col("_parent"), "left_anti")
            .select(F.lit(relation).alias("relation"), "child_value", "row_count"))


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Array of the names of the rules whose condition is true in a row."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))


def rule_findings(df: DataFrame, rules: Mapping[str, Column], keep: Sequence[Column | str] = ()) -> DataFrame:
    """One row per (input row, broken rule) with column ``rule`` plus ``keep``."""
    return (df.select(*keep, F.explode(broken_rules(rules)).alias("rule")))


def rule_summary(findings: DataFrame, rule_names: Sequence[str], distinct_col: str,
                 count_name: str, distinct_name: str) -> DataFrame:
    """Per rule: findings and distinct ``distinct_col``; every rule listed, zeros included."""
    agg = findings.groupBy("rule").agg(F.count(F.lit(1)).alias(count_name),
                                       F.count_distinct(distinct_col).alias(distinct_name))
    names = findings.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(r) for r in rule_names])).alias("rule"))
    return (names.join(F.broadcast(agg), "rule", "left")
            .select("rule", F.coalesce(count_name, F.lit(0)).cast("bigint").alias(count_name),
                    F.coalesce(distinct_name, F.lit(0)).cast("bigint").alias(distinct_name)))
