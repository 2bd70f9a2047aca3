"""Publishing tables: full replace with additive schema merge and a safe swap.

Without a transactional table format, a plain Parquet overwrite deletes the old
files before the new ones are complete, so a failed run loses the table. Here
every publish writes a new version folder and only then points the table name
at it (``CREATE OR REPLACE VIEW``), a single catalog operation:

* a failed write leaves the previous version readable under the same name;
* with ``merge_schema`` the new frame is aligned to the existing schema: old
  columns first, in their old order (null where the frame lacks them), then
  the frame's new columns; a changed type is rejected before anything is
  written;
* partitioned layouts are discovered from the folders at read time, so filters
  on partition columns prune folders.

Older version folders stay on storage (like old files of a table log) until an
operator removes them. ``fmt="delta"`` hands the write to Delta Lake's own
overwrite with ``mergeSchema`` when Delta is installed.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaConflict(ValueError):
    """A column would change its type on publish."""


def merge_schemas(df: DataFrame, existing: StructType) -> DataFrame:
    """Align ``df`` to ``existing``: old columns first (null if absent), then new ones."""
    incoming = {f.name: f for f in df.schema.fields}
    cols = []
    for f in existing.fields:
        if f.name in incoming:
            new_type = incoming[f.name].dataType
            if new_type.simpleString() != f.dataType.simpleString():
                raise SchemaConflict(
                    f"column {f.name!r} is {f.dataType.simpleString()} in the table "
                    f"but {new_type.simpleString()} in the new data")
            cols.append(F.col(f"`{f.name}`"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    old = {f.name for f in existing.fields}
    cols += [F.col(f"`{f.name}`") for f in df.schema.fields if f.name not in old]
    return df.select(*cols)


@dataclass
class Lakehouse:
    """Named tables in layers (databases) with data under a storage root.

    ``root`` defaults to the session's ``spark.sql.warehouse.dir``; ``catalog``
    optionally qualifies names (``catalog.layer.table``). ``space`` goes before the
    names of layers, so that several sets of tables can live in one catalog.
    """

    spark: SparkSession
    root: str | None = None
    catalog: str | None = None
    fmt: str = "parquet"
    space: str = ""

    def name(self, layer: str, table: str) -> str:
        parts = ([self.catalog] if self.catalog else []) + [self.space + layer, table]
        return ".".join(f"`{p}`" for p in parts)

    def storage_root(self) -> str:
        root = self.root or self.spark.conf.get("spark.sql.warehouse.dir")
        return root.rstrip("/")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table).replace("`", ""))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def ensure_layer(self, layer: str) -> None:
        qualified = ".".join(f"`{p}`" for p in ([self.catalog] if self.catalog else []) + [self.space + layer])
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualified}")

    def new_version_path(self, layer: str, table: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.storage_root()}/{self.space}{layer}/{table}/v{stamp}-{uuid.uuid4().hex[:12]}"

    def publish(self, df: DataFrame, layer: str, table: str, *, merge_schema: bool = True,
                partition_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
        """Replace the table's rows with ``df`` and return the table as read back."""
        self.ensure_layer(layer)
        name = self.name(layer, table)
        if self.fmt == "delta":
            writer = df.write.format("delta").mode("overwrite").option("mergeSchema", str(merge_schema).lower())
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.saveAsTable(name)
            return self.spark.table(name)
        if merge_schema and self.exists(layer, table):
            df = merge_schemas(df, self.spark.table(name).schema)
        path = self.new_version_path(layer, table)
        writer = df.write.mode("errorifexists").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._keep_schema(df, path)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {self.fmt}.`{path}`")
        return self.spark.table(name)

    def register(self, layer: str, table: str, path: str, columns: list[str], where: str = "true") -> DataFrame:
        """Name rows of a Parquet folder that a job keeps current; the table shows every later change of the folder."""
        self.ensure_layer(layer)
        name = self.name(layer, table)
        select = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {select} FROM parquet.`{path}` WHERE {where}")
        return self.spark.table(name)

    def _keep_schema(self, df: DataFrame, path: str) -> None:
        """A partitioned write of no rows leaves no file; add one without rows, so the table can be read."""
        try:
            self.spark.read.format(self.fmt).load(path)
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            self.spark.createDataFrame([], df.schema).write.mode("append").format(self.fmt).save(path)

    def publish_split(self, df: DataFrame, layer: str, split_col: str,
                      tables: dict[str, tuple[str, list[str]]]) -> dict[str, DataFrame]:
        """Write ``df`` once, partitioned by ``split_col``, and publish one table per value.

        ``tables`` maps a table name to (split value, its columns). All tables
        share one version folder written by one job, so they change together
        and the input is scanned once.
        """
        self.ensure_layer(layer)
        path = self.new_version_path(layer, "_".join(sorted(tables)))
        df.write.mode("errorifexists").format(self.fmt).partitionBy(split_col).save(path)
        self._keep_schema(df, path)
        out = {}
        for table, (value, cols) in tables.items():
            name = self.name(layer, table)
            select = ", ".join(f"`{c}`" for c in cols)
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {select} FROM "
                           f"{self.fmt}.`{path}` WHERE `{split_col}` = '{value}'")
            out[table] = self.spark.table(name)
        return out
