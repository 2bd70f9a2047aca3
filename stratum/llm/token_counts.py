"""How many tokens each document has, without encoding the documents.

Every distinct pre-token of the corpus is encoded once, only to count its
tokens. A document's count is the sum over its pre-tokens: those that are frequent
in the corpus are looked up in a table of bounded size that every task holds, the
others are joined to the counts by key. No ids of documents ever exist.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.bpe import read_definition
from stratum.llm.merges import ADDED, spread
from stratum.llm.pretokens import ByteBpe, joined_chars, utf8_bytes
from stratum.llm.tables import add_rest, id_and_text, list_column, most_frequent, text_blocks, written
from stratum.llm.words import sequence_hashes

MOST_SHARED = 1 << 19  # frequent pre-tokens that every task looks up itself, 16 bytes each
CONTEXT = 512  # tokens that a model reads at once
BLOCK = 1 << 20  # characters worked through at a time

_loaded: dict[int, ByteBpe] = {}


def byte_bpe(definition: str) -> ByteBpe:
    """The tokenizer of a definition, kept for later tasks of the same process."""
    if hash(definition) not in _loaded:
        _loaded.clear()
        _loaded[hash(definition)] = ByteBpe(definition)
    return _loaded[hash(definition)]


def _pieces(bpe: ByteBpe, texts: list[str]) -> tuple[np.ndarray, ...]:
    """Of all pre-tokens in a row: characters, start, size, text and key; and the special tokens of each text."""
    chars, offsets = joined_chars([bpe.mark_special(t) for t in texts])
    start = bpe.pieces(chars)
    size = np.diff(np.append(start, len(chars)))
    lone = bpe.classes[chars[start]] == ADDED  # special tokens, and the gap after each text
    special = np.diff(np.searchsorted(start[lone], offsets)) - 1
    start, size = start[~lone], size[~lone]
    row = np.searchsorted(offsets, start, "right") - 1
    return chars, start, size, row, sequence_hashes(chars, start, start + size, bpe.codes).view(np.int64), special


def count_pieces(docs: DataFrame, definition: str) -> DataFrame:
    """Every distinct pre-token of the texts: its key, how many tokens it has and how often it occurs (``times``)."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(shared.value)
        for texts in (t for b in batches for _, block in text_blocks(b, BLOCK) for t in block):
            chars, start, size, _, key, _ = _pieces(bpe, texts)
            _, one, times = np.unique(key, return_index=True, return_counts=True)
            data, before = utf8_bytes(chars[spread(start[one], size[one])])
            ends = np.concatenate([[0], before[np.cumsum(size[one])]]).astype(np.int32)
            pieces = pa.StringArray.from_buffers(len(one), pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes()))
            yield pa.record_batch([pieces, pa.array(times)], ["piece", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(shared.value)
        for batch in batches:
            chars, offsets = joined_chars(batch.column("piece").to_pylist())
            start, size = offsets[:-1], np.diff(offsets) - 1
            key = sequence_hashes(chars, start, start + size, bpe.codes).view(np.int64)
            tokens = np.diff(bpe.encode(chars, start, size)[1])
            yield pa.record_batch([pa.array(key), pa.array(tokens), batch.column("times")], ["key", "n_tokens", "times"])

    found = id_and_text(docs).mapInArrow(find, "piece string, times long").groupBy("piece").agg(F.sum("times").alias("times"))
    return found.mapInArrow(count, "key long, n_tokens long, times long")


def count_tokens(docs: DataFrame, definition: str, most_shared: int = MOST_SHARED) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes of the text in UTF-8 and n_tokens.

    Special tokens that a text spells out count as one token each; none are added. A null or empty
    text has no bytes and no tokens. Rows may repeat and doc_id may be null; other columns are
    ignored. Pre-tokens are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    counts = written(count_pieces(docs, definition), "piece-counts")
    frequent = most_frequent(counts, "times", most_shared).select("key", "n_tokens").toArrow()
    keys, tokens = (frequent.column(c).to_numpy() for c in ("key", "n_tokens"))
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((definition, np.append(keys[order], 0), np.append(tokens[order], 0), len(keys)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, keys, tokens, n = shared.value
        bpe = byte_bpe(definition)
        for part, blocks in (x for b in batches for x in text_blocks(b, BLOCK)):
            total, rest = np.zeros((2, part.num_rows), np.int64), []
            for texts in blocks:
                _, _, _, row, key, special = _pieces(bpe, texts)
                distinct, which = np.unique(key, return_inverse=True)
                at = np.searchsorted(keys[:n], distinct)
                known = (keys[at] == distinct) & (at < n)
                total[0] += [len(t.encode()) for t in texts]
                total[1] += special + np.bincount(row, np.where(known, tokens[at], 0)[which], part.num_rows).astype(np.int64)
                open_ = ~known[which]
                place, times = np.unique(row[open_] * len(distinct) + which[open_], return_counts=True)
                rest.append((place // len(distinct), distinct[place % len(distinct)], times) if len(place) else (place, place, times))
            rows, left, times = (np.concatenate(x) for x in zip(*rest))
            each = np.bincount(rows, minlength=part.num_rows)
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, total), list_column(left, each), list_column(times, each)],
                                  ["doc_id", "n_bytes", "n_tokens", "keys", "times"])

    rows = id_and_text(docs).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, keys array<long>, times array<long>")
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "token-counts")
    return add_rest(rows, counts.select("key", "n_tokens"), ["n_tokens"]).select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they are more than a model reads at once."""
    counts = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), read_definition(name="byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
