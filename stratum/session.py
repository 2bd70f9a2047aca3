"""Session helpers: sensible defaults for the jobs and the checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stratum",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` as the cluster names it.

    Jobs cut their lineage there. When the setting is absent, a folder under the
    session's warehouse (``spark.sql.warehouse.dir``, storage every executor
    reaches) is used instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints/{sc.applicationId}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stable(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage in the checkpoint folder.

    Used for intermediate results that a job reads more than once, so the
    chain that produced them (raw scan, deduplication, joins) is not repeated,
    and a lost executor recomputes only from the stored rows. They are stored as
    Parquet, which takes a fraction of the disk that ``DataFrame.checkpoint``
    needs for them and lets later steps read only their columns.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/frame-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_frames(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A ``stable`` for steps that run again and again: what it stored is deleted at the end of the block."""
    folder = f"{checkpoint_dir(spark)}/passing-{uuid4().hex}"

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
