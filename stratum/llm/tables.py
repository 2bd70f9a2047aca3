"""Intermediate tables and small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.words import bounded_rows, text_parts
from stratum.operators.ranking import top_k
from stratum.session import checkpoint_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared checkpoint folder and read it from there.

    For intermediate results that are read more than once. A lost executor
    costs no recomputation of what is written, and reads take only the columns
    they need.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the text operators work on; other columns never reach their tasks."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that models never learn from: crc32 of the id as text leaves 2."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def label_counts(labels: DataFrame, label: str) -> tuple[int, int]:
    """How many rows have label 0 and how many label 1."""
    row = labels.agg(F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)).first()
    return row[0], row[1]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, text and label of labelled documents, at most ``most`` of each label.

    They are chosen by a hash of their id, so every document has the same chance.
    ``labels`` has doc_id and ``label``; null labels do not count, and of
    contradicting ones for a document the largest does.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).alias("label")).dropna()
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    chosen = top_k(known, ["label"], [F.xxhash64("doc_id"), F.col("doc_id")], most, salt_col="doc_id").drop("rank")
    return id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def filter_texts(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text ``keep`` accepts, whatever other columns they have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in bounded_rows(b)):
            yield part.filter(pa.array(keep(part.column("text"))))

    return docs.mapInArrow(run, docs.schema)


def most_frequent(counts: DataFrame, times: str, most: int) -> DataFrame:
    """The rows of ``counts`` that occur most often by their column ``times``: at most ``most`` rows.

    A count of rows for each power of the fourth root of two finds the least number of times to ask
    for, so no rows are sorted. Rows that share that power are taken or left together.
    """
    level = F.floor(4 * F.log2(F.greatest(F.col(times), F.lit(1))))
    taken, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        least = row["level"]
    return counts.where(F.lit(False) if least is None else level >= least)


def add_rest(rows: DataFrame, values: DataFrame, sums: list[str]) -> DataFrame:
    """Complete the columns ``sums`` of ``rows`` with what its ``keys`` are worth, each ``times`` over.

    ``rows`` has a distinct number ``row``, and arrays ``keys`` and ``times`` of equal length;
    ``values`` has one row for each ``key``, with the columns ``sums``. The arrays are left out of
    the result.
    """
    each = (rows.select("row", F.explode(F.arrays_zip("keys", "times")).alias("one"))
            .select("row", F.col("one.keys").alias("key"), F.col("one.times").alias("times")))
    more = each.join(values, "key").groupBy("row").agg(*[F.sum(F.col(c) * F.col("times")).alias(f"more_{c}") for c in sums])
    completed = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in sums}
    return rows.drop("keys", "times").join(more, "row", "left").withColumns(completed).drop(*[f"more_{c}" for c in sums])


def list_column(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A column of lists: the first ``counts[0]`` values, the next ``counts[1]`` and so on."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def text_blocks(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, Iterator[list[str]]]]:
    """Parts of a batch with their texts; null counts as empty.

    The texts of a part come in one list of about ``size`` bytes. A text that is longer makes a part
    of its own and comes in several lists of one item, so the work on it needs no more memory.
    """
    for part in bounded_rows(batch, size=size):
        texts = [t or "" for t in part.column("text").to_pylist()]
        yield part, iter([texts]) if len(texts) > 1 else ([piece] for piece in text_parts(texts[0], size))
