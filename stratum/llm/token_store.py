"""Token ids of a corpus in binary shards with constant-time access by document id.

Documents are stored in ascending order of their id. Each shard is one row of a
Parquet table that Spark writes and reads on any storage:

* ``tokens``: the ids of its documents in a row, as little-endian unsigned integers
  of ``width`` bytes (2 where the vocabulary allows it, else 4);
* ``doc_ids`` and ``ends``: each document's id and where its tokens end (int64);
  documents without an id come first, ``n_unnamed`` of them;
* ``levels``, ``bits``, ``places`` and ``prints``: a minimal perfect hash index. It maps n
  distinct ids to 0..n-1 with a few bits each; there it finds the first
  document of that id, and a fingerprint that tells ids the shard does not hold;
* ``part``, ``before``, ``first_id`` and ``last_id`` place the shard in the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.bpe import read_definition, word_bpe
from stratum.llm.tables import id_and_text
from stratum.llm.words import mix
from stratum.session import checkpoint_dir

SHARD_TOKENS = 8 << 20
SPARE = 2  # places per id on each level of the hash
SCHEMA = ("part int, before long, n_tokens long, first_id long, last_id long, n_unnamed long, width int, "
          "tokens binary, doc_ids binary, ends binary, levels binary, bits binary, places binary, prints binary")


class PerfectHash(NamedTuple):
    """On each level an id sets the bit of its place if no other remaining id has that place;
    an id's number is the count of bits before its own."""

    levels: np.ndarray  # number of places on each level
    bits: np.ndarray

    @staticmethod
    def build(ids: np.ndarray) -> PerfectHash:
        levels, bits = [], []
        while len(ids):
            size = SPARE * len(ids)
            place = PerfectHash.place(ids, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            ids = ids[~alone[place]]
        return PerfectHash(np.array(levels, np.int64), np.concatenate(bits) if bits else np.zeros(0, bool))

    @staticmethod
    def place(ids: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mix(ids.astype(np.int64).view(np.uint64) ^ salt) % np.uint64(size)).astype(np.int64)

    def number(self, ids: np.ndarray) -> np.ndarray:
        """The number of each id; -1 or any number for an id that was not there at first."""
        before = np.cumsum(self.bits) - self.bits
        out = np.full(len(ids), -1)
        open_, start = np.arange(len(ids)), 0
        for level, size in enumerate(self.levels.tolist()):
            at = start + self.place(ids[open_], level, size)
            out[open_[self.bits[at]]] = before[at[self.bits[at]]]
            open_ = open_[~self.bits[at]]
            start += size
        return out


def _print(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64) + np.uint64(77)) >> np.uint64(32)).astype("<u4")


def _shard(part: int, before: int, doc_ids: list[int | None], tokens: list[np.ndarray], width: int) -> dict[str, Any]:
    unnamed = sum(i is None for i in doc_ids)
    named = np.array(doc_ids[unnamed:], np.int64)
    ids, first = np.unique(named, return_index=True)
    index = PerfectHash.build(ids)
    slots = index.number(ids)
    places, prints = np.zeros(len(ids), "<u4"), np.zeros(len(ids), "<u4")
    places[slots], prints[slots] = first + unnamed, _print(ids)
    ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
    return {"part": part, "before": before, "n_tokens": int(ends[-1]),
            "first_id": int(ids[0]) if len(ids) else None, "last_id": int(ids[-1]) if len(ids) else None,
            "n_unnamed": unnamed, "width": width, "tokens": np.concatenate(tokens).astype(f"<u{width}").tobytes(),
            "doc_ids": np.concatenate([np.zeros(unnamed, np.int64), named]).tobytes(), "ends": ends.tobytes(),
            "levels": index.levels.tobytes(), "bits": np.packbits(index.bits).tobytes(),
            "places": places.tobytes(), "prints": prints.tobytes()}


def write_store(docs: DataFrame, definition: str, path: str, end_id: int | None = None,
                shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the shards to ``path``.

    ``end_id`` is appended to each document. A null text is an empty document. Rows
    that share a doc_id are stored one after the other; other columns are ignored.
    Documents are dealt out by ranges of doc_id, and by text among equal ids, so no
    task needs more than its range, and a shard closes at ``shard_tokens``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(shared.value)
        width = 2 if max(len(bpe.tokens) - 1, end_id or 0) < 1 << 16 else 4
        part, before, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        kinds = {f.name: f.type for f in shard_fields}

        def close() -> pa.RecordBatch:
            row = _shard(part, before, doc_ids, tokens, width)
            return pa.record_batch([pa.array([row[k]], kind) for k, kind in kinds.items()], list(kinds))

        for rows, ids, offsets in (x for b in batches for x in bpe.encode_column(b)):
            end = np.array([] if end_id is None else [end_id], ids.dtype)
            for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), offsets, offsets[1:]):
                doc_ids.append(doc_id)
                tokens.append(np.concatenate([ids[a:b], end]))
                size += len(tokens[-1])
                if size >= shard_tokens:
                    yield close()
                    before, size = before + size, 0
                    doc_ids.clear(), tokens.clear()
        if doc_ids:
            yield close()

    integer, long, binary = pa.int32(), pa.int64(), pa.binary()
    kind = {"int": integer, "long": long, "binary": binary}
    shard_fields = [pa.field(*[x.split()[0], kind[x.split()[1]]]) for x in SCHEMA.split(", ")]
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (id_and_text(docs).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, SCHEMA).write.option("compression", "zstd").parquet(path))


def _documents(shard: dict[str, Any], ids: np.ndarray | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, start in the shard, tokens) of the documents with the given ids, or of all."""
    own, ends = np.frombuffer(shard["doc_ids"], np.int64), np.frombuffer(shard["ends"], np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    tokens = np.frombuffer(shard["tokens"], f"<u{shard['width']}")
    unnamed = shard["n_unnamed"]
    if ids is None:
        for k in range(unnamed):
            yield None, int(starts[k]), tokens[starts[k]:ends[k]]
        ids = np.unique(own[unnamed:])
    levels = np.frombuffer(shard["levels"], np.int64)
    if not len(levels) or not len(ids):
        return
    bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=int(levels.sum())).astype(bool)
    slots = PerfectHash(levels, bits).number(ids)
    held = (slots >= 0) & (np.frombuffer(shard["prints"], "<u4")[slots] == _print(ids))
    places = np.frombuffer(shard["places"], "<u4")[slots]
    for doc_id, k in zip(ids[held].tolist(), places[held].tolist()):
        while k < len(own) and own[k] == doc_id:  # all rows that share the id
            yield doc_id, int(starts[k]), tokens[starts[k]:ends[k]]
            k += 1


def fetch(spark: SparkSession, path: str, ids: Sequence[int]) -> DataFrame:
    """doc_id and tokens (array) of the documents with the given ids; unknown ids give no row.

    Only shards whose range of ids holds one of them are opened.
    """
    wanted = np.unique(np.array(ids, np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for b in batches for row in b.to_pylist()):
            near = wanted[(wanted >= shard["first_id"]) & (wanted <= shard["last_id"])]
            found = list(_documents(shard, near))
            yield pa.record_batch([pa.array([d for d, _, _ in found], pa.int64()),
                                   pa.array([t.tolist() for _, _, t in found], pa.list_(pa.int64()))], ["doc_id", "tokens"])

    low, high = (int(wanted[0]), int(wanted[-1])) if len(wanted) else (1, 0)
    return (spark.read.schema(SCHEMA).parquet(path).where((F.col("first_id") <= high) & (F.col("last_id") >= low))
            .mapInArrow(run, "doc_id long, tokens array<long>"))


def list_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store, found through its index: doc_id, start (tokens of all
    documents before it), n_tokens, and ids_crc32 of its ids as little-endian uint32."""
    store = spark.read.schema(SCHEMA).parquet(path)
    starts, total = {}, 0
    # One row per writing task, whatever the number of documents.
    for row in store.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("n")).orderBy("part").collect():
        starts[row.part], total = total, total + row.n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for b in batches for row in b.to_pylist()):
            first = starts[shard["part"]] + shard["before"]
            rows = [(d, first + at, len(t), zlib.crc32(t.astype("<u4").tobytes())) for d, at, t in _documents(shard)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return store.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' tokens, each closed by id 2, to a new store and list what it holds."""
    path = f"{checkpoint_dir(spark)}/token-store-{uuid4().hex}"
    write_store(spark.read.parquet(f"{root}/documents.parquet"), read_definition(), path, end_id=2)
    return list_documents(spark, path)
