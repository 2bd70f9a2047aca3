"""Publishing tables: replace, additive schema merge, rejected type changes and
failed writes that leave the previous version readable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum.sinks.tables import Lakehouse, SchemaConflict


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_overwrite_replaces_rows(spark):
    lake = Lakehouse(spark)
    lake.publish(spark.createDataFrame([(1, "a")], "k int, v string"), "t_layer", "replace")
    out = lake.publish(spark.createDataFrame([(2, "b")], "k int, v string"), "t_layer", "replace")
    assert rows(out) == [(2, "b")]


def test_merge_keeps_old_columns_and_appends_new(spark):
    lake = Lakehouse(spark)
    lake.publish(spark.createDataFrame([(1, "x")], "a int, b string"), "t_layer", "merge")
    out = lake.publish(spark.createDataFrame([(2, 5)], "a int, c int"), "t_layer", "merge")
    assert out.columns == ["a", "b", "c"]
    assert rows(out) == [(2, None, 5)]


def test_type_change_rejected_and_table_unchanged(spark):
    lake = Lakehouse(spark)
    lake.publish(spark.createDataFrame([(1, "x")], "a int, b string"), "t_layer", "typed")
    with pytest.raises(SchemaConflict):
        lake.publish(spark.createDataFrame([("1", "y")], "a string, b string"), "t_layer", "typed")
    assert rows(lake.read("t_layer", "typed")) == [(1, "x")]


def test_failed_write_leaves_previous_version(spark):
    lake = Lakehouse(spark)
    lake.publish(spark.createDataFrame([(1,)], "a int"), "t_layer", "failing")
    bad = spark.range(10).select(F.when(F.col("id") < 5, F.col("id").cast("int"))
                                 .otherwise(F.raise_error(F.lit("boom"))).alias("a"))
    with pytest.raises(Exception):
        lake.publish(bad, "t_layer", "failing")
    assert rows(lake.read("t_layer", "failing")) == [(1,)]


def test_partitioned_table_prunes_folders(spark):
    lake = Lakehouse(spark)
    df = spark.createDataFrame([(2024, 1, "a"), (2024, 2, "b"), (2025, 1, "c")], "y int, m int, v string")
    lake.publish(df, "t_layer", "parts", partition_by=["y", "m"])
    q = lake.read("t_layer", "parts").where("y = 2024 AND m = 2")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and rows(q.select("v")) == [("b",)]


def test_partitioned_table_without_rows_can_be_read(spark, tmp_path):
    from stratum.sinks.tables import Lakehouse

    nothing = spark.createDataFrame([], "id long, month int")
    table = Lakehouse(spark, root=str(tmp_path)).publish(nothing, "bronze", "no_rows", merge_schema=False, partition_by=["month"])
    assert table.count() == 0 and set(table.columns) == {"id", "month"}
