"""What each of several document filters removes, in every order in which they can run.

Each document is tested by all filters, whatever the others say, and counts in its
source under the set of filters that it fails. Those counts settle every order at
once. One filter drops copies of texts with a smaller id, so a document's set can
change when a later file brings a smaller one: the stream keeps the smallest id of
each text as state, takes back what it counted before and counts it anew. Files
are worked through once, and new files only cost their own reading.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import md5
from itertools import permutations
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stratum.llm.tables import text_blocks, written
from stratum.llm.words import SPACED, find_words, mix, row_bounds, text_bytes
from stratum.session import checkpoint_dir

FILTERS = "ABCDE"  # short, repetitive, shouting, symbols, copy
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = (1 << k for k in range(len(FILTERS)))
LEAST_WORDS = 50
LEAST_DISTINCT = 65  # percent of the words
MOST_CAPITALS = 5  # percent of the characters
BLOCK = 1 << 20  # characters worked through at a time
STEPS = 4  # micro-batches that the files are dealt to
TEXTS_PER_STATE = 1000
COUNTED = "part string, failed int, quality int, toxic int, n long"

_CAPITAL, _SYMBOL = np.zeros((2, 256), bool)
_CAPITAL[0x41:0x5B] = True
_SYMBOL[list(b"#$%&*|")] = True


def failed_filters(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[bytes]]]:
    """Parts of a batch with the filters but ``COPY`` that each text fails, and a digest of the text."""
    for part, blocks in text_blocks(batch, BLOCK):
        n = part.num_rows
        totals, distinct, digests = np.zeros((4, n), np.int64), [], [md5(usedforsecurity=False) for _ in range(n)]
        for texts in blocks:
            data, offsets = text_bytes(pa.array(texts, pa.string()))
            words = find_words(data, offsets, SPACED, lower=False)
            marks = ((data & 0xC0) != 0x80, _CAPITAL[data], _SYMBOL[data])
            totals += [np.diff(row_bounds(words, n)), *(np.diff(np.concatenate([[0], np.cumsum(m)])[offsets]) for m in marks)]
            own, first = np.unique(words.hash ^ mix(words.row.astype(np.uint64)), return_index=True)
            distinct.append((own, words.row[first]))
            for digest, text in zip(digests, texts):
                digest.update(text.encode())
        own, row = map(np.concatenate, zip(*distinct))
        n_distinct = np.bincount(row[np.unique(own, return_index=True)[1]] if len(distinct) > 1 else row, minlength=n)
        n_words, chars, capitals, symbols = totals
        failed = (SHORT * (n_words < LEAST_WORDS) + REPETITIVE * (100 * n_distinct < LEAST_DISTINCT * n_words)
                  + SHOUTING * (100 * capitals > MOST_CAPITALS * chars) + SYMBOLS * (symbols > 0))
        yield part, failed, [d.digest() for d in digests]


def _test_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, failed, digests in (x for b in batches for x in failed_filters(b)):
        yield pa.record_batch([part.column("doc_id"), part.column("part"), pa.array(digests, pa.binary()), pa.array(failed, pa.int32())],
                              ["doc_id", "part", "digest", "failed"])


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of equal texts in a batch keep only the smallest id open; the others are copies for certain
    and leave with a null id, added up. So a text that is everywhere is a row for each batch."""
    for batch in batches:
        rows = batch.to_pandas(integer_object_nulls=False, types_mapper={pa.int64(): pd.Int64Dtype()}.get)
        least = rows.groupby("digest")["doc_id"].transform("min")
        copy = (rows["doc_id"] > least).fillna(False).astype(bool)
        rows.loc[copy, "failed"] |= COPY
        settled = copy | rows["doc_id"].isna()
        rows.loc[settled, "doc_id"] = pd.NA
        rows.loc[settled, "digest"] = b""
        keys = ["doc_id", "digest", "part", "failed", "quality", "toxic"]
        rows = rows.groupby(keys, dropna=False, as_index=False).agg(n=("failed", "size"))
        yield pa.RecordBatch.from_pandas(rows, pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("part", pa.string()), *(
            (c, pa.int32()) for c in keys[3:]), ("n", pa.int64())]), preserve_index=False)


def _packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _count_changes(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new rows add to the counts and take back from them. The state has, for each text of the
    key, its rows with the smallest id so far."""
    rows = pd.concat(frames, ignore_index=True).drop(columns="state_key").assign(counted=0)
    settled, rows = rows[rows["doc_id"].isna()], rows[rows["doc_id"].notna()]
    changes = [settled]
    if len(rows):
        rows["doc_id"] = rows["doc_id"].astype("int64")
        if state.exists:
            before = pa.ipc.open_stream(state.get[0]).read_pandas()
            rows = pd.concat([before.assign(counted=before["n"]), rows], ignore_index=True)
        copy = rows["doc_id"] > rows.groupby("digest")["doc_id"].transform("min")
        changes += [rows[~copy].assign(n=rows["n"] - rows["counted"]), rows[copy].assign(failed=rows["failed"] | COPY),
                    rows[copy].assign(n=-rows["counted"])]
        first = rows[~copy].drop(columns="counted")
        state.update((_packed(first.groupby([c for c in first.columns if c != "n"], as_index=False)["n"].sum()),))
    counts = pd.concat(changes).groupby(["part", "failed", "quality", "toxic"], as_index=False)["n"].sum()
    yield counts[counts["n"] != 0]


def count_failures(spark: SparkSession, path: str, labels: DataFrame, out: str, checkpoint: str, state_keys: int,
                   files_per_step: int) -> None:
    """Work through the Parquet files at ``path`` that ``checkpoint`` does not know yet, and append to
    the folder ``out`` how the counts change: part, failed (set of filters), quality, toxic, n.

    Texts are dealt to ``state_keys`` states, which must stay the same for a checkpoint.
    """
    schema = spark.read.parquet(path).schema
    docs = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_step).parquet(path)
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text")
    tested = narrow.mapInArrow(_test_texts, "doc_id long, part string, digest binary, failed int")
    known = tested.join(labels, "doc_id", "left").fillna(-1, ["quality", "toxic"])
    rows = known.select("doc_id", "digest", "part", "failed", "quality", "toxic").mapInArrow(
        _first_copies, "doc_id long, digest binary, part string, failed int, quality int, toxic int, n long")
    keyed = rows.withColumn("state_key", F.pmod(F.xxhash64("digest", F.when(F.col("doc_id").isNull(), F.hash("part", "failed", "n"))), F.lit(state_keys)))
    changes = keyed.groupBy("state_key").applyInPandasWithState(_count_changes, COUNTED, "texts binary", "append", GroupStateTimeout.NoTimeout)
    (changes.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())


def audit_orders(counts: DataFrame) -> DataFrame:
    """What every filter removes at its step of every order, from the changes of ``count_failures``.

    One row for each part, filter_order and step. Of the documents that the filter fails, removed are
    those that no earlier filter failed, redundant the others. shapley adds up removed over all orders:
    of the filters that a document fails, each comes first in an equal share of them.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [(order, k + 1, 1 << FILTERS.index(order[k]), sum(1 << FILTERS.index(f) for f in order[:k])) for order in orders for k in range(len(FILTERS))]
    every = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("filter_order", "step", "own", "earlier"), s)]) for s in steps])
    n = F.col("n")
    totals = counts.groupBy("part", "failed", "quality", "toxic").agg(F.sum(n).alias("n"))
    rows = totals.select("*", F.explode(every).alias("s")).select("part", "failed", "quality", "toxic", "n", "s.*")
    own, earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) != 0
    removed = own & ~earlier

    def total(condition: F.Column, value: F.Column = n) -> F.Column:
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    return rows.groupBy("part", "filter_order", "step").agg(
        total(~own & ~earlier).alias("kept"), total(removed).alias("removed"), total(own & earlier).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(removed & (F.col("quality") == 1)).alias("good_lost"), total(removed & (F.col("toxic") == 1)).alias("toxic_lost"),
        total(own, (n * math.factorial(len(FILTERS)) / F.bit_count("failed")).cast("long")).alias("shapley"))


def audit_filters(spark: SparkSession, path: str, labels: DataFrame) -> DataFrame:
    """``audit_orders`` of all documents (doc_id, text, source) in the Parquet files at ``path``.

    ``labels`` has doc_id, quality and toxic; of several rows for a document the largest values count.
    A null text counts as empty and a null source as the part ''. Equal rows are no copies of each
    other, as neither id is smaller; a document without an id is no copy and has none. No documents
    give no rows. Texts are told apart by their MD5 digest.
    """
    docs = spark.read.parquet(path)
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("quality").cast("int").alias("quality"), F.max("toxic").cast("int").alias("toxic"))
    folder = f"{checkpoint_dir(spark)}/filter-audit-{uuid4().hex}"
    count_failures(spark, path, written(known, "audit-labels"), f"{folder}/counts", f"{folder}/progress",
                   state_keys=docs.count() // TEXTS_PER_STATE + 1, files_per_step=math.ceil(len(docs.inputFiles()) / STEPS))
    return audit_orders(spark.read.schema(COUNTED).parquet(f"{folder}/counts"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """How five quality filters overlap on the documents of each source, in all their orders."""
    files = f"{root}/{{documents}}.parquet"  # a stream takes a table that is a single file only by a pattern
    return audit_filters(spark, files, spark.read.parquet(f"{root}/labels.parquet"))
