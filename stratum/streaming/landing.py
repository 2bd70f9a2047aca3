"""The order-line landing folder as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from stratum.sources.feeds import ORDER_ITEMS

# Landed-text layout of an order-line file: every cell as text except the key
# numbers, plus the file it came in and when that file arrived.
LANDED_SCHEMA = StructType(
    [StructField(f.name, LongType() if f.name == "order_id" else IntegerType() if f.name == "item_seq"
                 else StringType(), True) for f in ORDER_ITEMS.schema.fields]
    + [StructField("src_file", StringType(), True), StructField("landed_at", TimestampNTZType(), True)])


HEADER_SCHEMA = StructType(
    [StructField("order_id", LongType(), True)]
    + [StructField(c, StringType(), True) for c in ("order_status", "customer_id", "ship_country_code", "currency", "line_count",
                                                    "order_total", "src_file")]
    + [StructField("landed_at", TimestampNTZType(), True)])


def landing_stream(spark: SparkSession, path: str, *, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None, schema: StructType = LANDED_SCHEMA) -> DataFrame:
    """Stream of landed order lines (or headers, with ``HEADER_SCHEMA``), files taken oldest first.

    ``fmt="parquet"`` reads landed-text files that carry ``src_file`` and
    ``landed_at``; ``fmt="csv"`` reads raw CSV files and takes the file path
    and modification time from the file itself.
    """
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        text = StructType([StructField(f.name, StringType(), True) for f in ORDER_ITEMS.schema.fields])
        df = reader.schema(text).option("header", "true").csv(path)
        return df.select(
            *[F.col(c).cast(LANDED_SCHEMA[c].dataType).alias(c) if c in ("order_id", "item_seq") else F.col(c)
              for c in ORDER_ITEMS.columns],
            F.col("_metadata.file_path").alias("src_file"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"))
    return reader.schema(schema).format(fmt).load(path)


def file_order(df: DataFrame) -> list:
    """Ordering of landing files: arrival time, then file name."""
    return [F.col("landed_at"), F.col("src_file")]


def order_bucket(order_id: F.Column, bucket_size: int) -> F.Column:
    """State partition of an order: consecutive order numbers share a bucket, so
    a batch of recent files rewrites few partitions."""
    return F.floor(order_id / F.lit(bucket_size)).cast("long")
