"""Readers that turn a feed into a typed DataFrame with row lineage.

Two inputs are supported for every feed:

* the CSV files themselves (``read_csv_feed``), read with the declared schema
  through Spark's CSV source, exactly as they land;
* a landed-text table (``read_landed`` / ``type_landed``), one row per CSV line
  with every cell kept as raw text plus the file it came in (``src_file``).
  The declared types are applied with whole-text rules, so a cell that is not
  a number becomes null and the row stays.

Both add the lineage columns ``_source_file`` and ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.parsing import declared
from stratum.sources.feeds import FeedSpec


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed table stored as Parquet under ``root`` (``<root>/<table>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def add_lineage(df: DataFrame, source_file: str | F.Column) -> DataFrame:
    """Append ``_source_file`` and ``ingested_at`` (one load time per action)."""
    src = F.col(source_file) if isinstance(source_file, str) else source_file
    return df.withColumns({"_source_file": src.cast("string"),
                           "ingested_at": F.current_timestamp()})


def read_csv_feed(spark: SparkSession, path: str, spec: FeedSpec, *, header: bool = True,
                  delimiter: str = ",", mode: str = "PERMISSIVE",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Read CSV files matching ``path`` with the feed's declared schema, no inference.

    Columns bind by position; unparseable numbers become null and the row stays
    (PERMISSIVE). ``_source_file`` is the URI of each row's file, captured at
    the scan.
    """
    reader = (spark.read.schema(spec.schema)
              .option("header", str(header).lower())
              .option("delimiter", delimiter)
              .option("mode", mode))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    return add_lineage(df.select(*spec.columns, F.col("_metadata.file_path").alias("_f")), "_f").drop("_f")


def type_landed(landed: DataFrame, spec: FeedSpec, source_col: str = "src_file") -> DataFrame:
    """Apply the feed's declared schema to a landed-text frame and add lineage."""
    cols = [declared(f.name, f.dataType.simpleString()).alias(f.name) for f in spec.schema.fields]
    typed = landed.select(*cols, F.col(source_col).alias("_src"))
    return add_lineage(typed, "_src").drop("_src")


def read_landed(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """Typed bronze rows of a feed from its landed-text table under ``root``."""
    return type_landed(read_raw(spark, root, spec.landed_table), spec)
