"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

The tokens of both are laid over the bytes of a text; wherever tokens of both end
together, a group ends. All tokens of one kind in a group are linked with all of
the other. Most groups are one token of each kind with the same bytes: an array
from ids of the first to ids of the second tokenizer names these links, so they are
counted in arrays as long as the vocabulary. Only the other links are shuffled as
pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.bpe import read_definition
from stratum.llm.merges import ADDED, SPACE, spread
from stratum.llm.pretokens import GAP, META_SPACE, ByteBpe, PieceBpe, joined_chars
from stratum.llm.tables import add_rest, id_and_text, list_column, most_frequent, text_blocks, written
from stratum.llm.words import sequence_hashes

MOST_SHARED = 1 << 19  # frequent irregular pairs that every task looks up itself, 24 bytes each
BLOCK = 1 << 20  # characters worked through at a time
LARGE_GROUP = 1 << 12  # links; in larger groups equal tokens are counted before they are paired
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Links(NamedTuple):
    """Links by text: ``pair`` is the first id << 32 | the second."""

    row: np.ndarray
    pair: np.ndarray
    times: np.ndarray

    def summed(self) -> Links:
        """One entry for each text and pair, in order."""
        pairs, code = np.unique(self.pair, return_inverse=True)
        code += self.row * len(pairs)
        order = np.argsort(code, kind="stable")
        code = code[order]
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
        times = np.add.reduceat(self.times[order], first) if len(first) else self.times
        return Links(code[first] // max(len(pairs), 1), pairs[code[first] % max(len(pairs), 1)], times)


class Aligner:
    """Both tokenizers, and the second's id for the bytes of each id of the first (-1: none)."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = ByteBpe(definition), PieceBpe(model)
        by_bytes = {token: k for k, token in reversed(list(enumerate(self.b.token_bytes))) if token}
        by_bytes |= {token: k for k, token in enumerate(self.b.token_bytes) if k not in self.b.bytes}  # whole pieces first
        self.same = np.array([by_bytes.get(token, -1) if token else -1 for token in self.a.token_bytes])
        most = max(len(self.a.token_bytes), len(self.b.token_bytes))
        self.names = [mark + str(k) for mark in ";,|" for k in range(most)]
        self.name_size = np.array(list(map(len, self.names)))
        self.most = most

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], Links]:
        """Of texts that are empty or start with a space: ``COUNTS`` of each, its groups as text with
        a semicolon before each group, and its links."""
        chars, offsets = joined_chars(texts)
        kind = self.a.classes[chars]
        first = kind != ADDED
        first[1:] &= (kind[:-1] == ADDED) | ((chars[1:] == 0x20) & (kind[:-1] != SPACE))
        start = np.flatnonzero(first)
        ends = np.flatnonzero(np.append(first[1:], True) | np.append(kind[1:] == ADDED, True)) + 1
        end = ends[np.searchsorted(ends, start, "right")]
        row = np.searchsorted(offsets, start, "right") - 1
        _, one, which = np.unique(sequence_hashes(chars, start, end, self.a.codes), return_index=True, return_inverse=True)
        counts, names, links = self._align_distinct(chars, start[one], (end - start)[one])
        totals = np.stack([np.bincount(row, c[which], len(texts)) for c in counts]).astype(np.int64)
        bounds = np.searchsorted(row, np.arange(len(texts) + 1))
        named = ["".join(map(names.__getitem__, which[a:b].tolist())) for a, b in zip(bounds, bounds[1:])]

        place, often = np.unique(row * len(one) + which, return_counts=True)
        row, which = (place // len(one), place % len(one)) if len(one) else (place, place)
        at = np.searchsorted(links.row, np.arange(len(one) + 1))
        size = np.diff(at)[which]
        each = spread(at[which], size)
        return totals, named, Links(np.repeat(row, size), links.pair[each], links.times[each] * np.repeat(often, size)).summed()

    def _align_distinct(self, chars: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, list[str], Links]:
        """The same for the stretches chars[start:start+size], over which no token reaches."""
        own = np.full(int(size.sum()) + len(size), GAP, np.uint32)
        begin = np.cumsum(size + 1) - size - 1
        own[spread(begin, size)] = chars[spread(start, size)]
        pieces = self.a.pieces(own)
        length = np.diff(np.append(pieces, len(own)))
        inside = own[pieces] != GAP
        a, _ = self.a.encode(own, pieces[inside], length[inside])
        b, before = self.b.encode(own, begin, size)
        end_a, end_b = np.cumsum(self.a.token_size[a]), np.cumsum(self.b.token_size[b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        n_a, n_b = (np.bincount(g, minlength=len(ends)) for g in (group_a, group_b))
        stretch = np.searchsorted(before, np.cumsum(n_b), "left") - 1  # of each group
        counts = np.stack([np.bincount(stretch, n, len(size)) for n in (n_a, n_b, np.ones(len(ends)), n_a * n_b)])

        first_a, first_b = np.diff(group_a, prepend=-1) > 0, np.diff(group_b, prepend=-1) > 0
        code = np.empty(len(a) + len(b), np.int64)
        code[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]] = a + np.where(first_a, 0, self.most)
        code[np.arange(len(b)) + np.cumsum(n_a)[group_b]] = b + np.where(first_b, 2, 1) * self.most
        text = "".join(map(self.names.__getitem__, code.tolist()))
        tokens = np.bincount(stretch, n_a + n_b, len(size)).astype(np.int64)
        cut = np.concatenate([[0], np.cumsum(self.name_size[code])])[np.concatenate([[0], np.cumsum(tokens)])]
        names = [text[x:y] for x, y in zip(cut.tolist(), cut[1:].tolist())]

        small = n_a * n_b <= LARGE_GROUP
        partners = np.where(small, n_b, 0)[group_a]
        pair = np.repeat(a, partners) << 32 | b[spread((np.cumsum(n_b) - n_b)[group_a], partners)]
        found = [Links(np.repeat(stretch[group_a], partners), pair, np.ones(len(pair), np.int64))]
        for g in np.flatnonzero(~small):
            (x, often_x), (y, often_y) = (np.unique(t[k == g], return_counts=True) for t, k in ((a, group_a), (b, group_b)))
            found.append(Links(np.full(len(x) * len(y), stretch[g]), np.add.outer(x << 32, y).ravel(), np.outer(often_x, often_y).ravel()))
        return counts, names, Links(*map(np.concatenate, zip(*found))).summed()


_loaded: dict[int, Aligner] = {}


def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers, kept for later tasks of the same process."""
    key = hash((definition, model))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Aligner(definition, model)
    return _loaded[key]


def read_model(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A piece tokenizer's model; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def link_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``COUNTS``, groups_sha256 and its distinct links.

    ``same`` has the first tokenizer's ids that are linked with the id of the same bytes, ``odd`` the
    other pairs, each with how often they are linked. Both tokenizers see the text with a space
    before it. Texts that are null, empty or hold the character that stands for spaces in the
    second vocabulary have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*shared.value)
        for part, blocks in (x for b in batches for x in text_blocks(b, BLOCK)):
            n, whole = part.num_rows, part.column("text")
            usable = pc.fill_null(pc.and_not(pc.greater(pc.binary_length(whole), 0), pc.match_substring(whole, META_SPACE)), False).to_pylist()
            totals, digests, links = np.zeros((len(COUNTS), n), np.int64), [sha256() for _ in range(n)], []
            for k, texts in enumerate(blocks):
                counts, named, found = tool.align([("" if k else " ") + t if ok else "" for t, ok in zip(texts, usable)])
                totals += counts
                links.append(found)
                for digest, groups in zip(digests, named):
                    digest.update(groups[not k:].encode())
            row, pair, times = links[0] if len(links) == 1 else Links(*map(np.concatenate, zip(*links))).summed()
            same = tool.same[pair >> 32] == pair & 0xFFFFFFFF
            lists = []
            for chosen, value in ((same, pair >> 32), (~same, pair)):
                each = np.bincount(row[chosen], minlength=n)
                lists += [list_column(value[chosen], each), list_column(times[chosen], each)]
            hashed = [d.hexdigest() if tokens else "" for d, tokens in zip(digests, totals[0])]
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, totals), pa.array(hashed, pa.string()), *lists],
                                  ["doc_id", *COUNTS, "groups_sha256", "same", "same_times", "odd", "odd_times"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", groups_sha256 string, "
                                        "same array<long>, same_times array<long>, odd array<long>, odd_times array<long>")


def _count_same(linked: DataFrame) -> DataFrame:
    """In how many documents each id is linked with the id of the same bytes: a, docs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)  # as long as the vocabulary
        for batch in batches:
            more = np.bincount(batch.column("same").flatten().to_numpy(), minlength=len(total))
            more[:len(total)] += total
            total = more
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["a", "docs"])

    return linked.select("same").mapInArrow(run, "a long, docs long").groupBy("a").agg(F.sum("docs").alias("docs"))


def _vector(rows: DataFrame, size: int) -> np.ndarray:
    """The second column by the ids in the first, 0 where there is none."""
    table = rows.toArrow()
    out = np.zeros(size, np.int64)
    out[table.column(0).to_numpy()] = table.column(1).to_numpy()
    return out


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, most_shared: int = MOST_SHARED) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``COUNTS``, n_best, count_sum and groups_sha256.

    A pair of ids counts in how many rows it is linked. n_best are a document's links whose pair
    counts as much as any pair of its first id, count_sum adds up the counts of all its links. See
    ``link_documents`` for texts without tokens; their numbers are 0. Rows may repeat and doc_id may
    be null; other columns are ignored.
    """
    spark = docs.sparkSession
    linked = written(link_documents(docs, definition, model), "token-links")
    pairs = written(linked.select(F.explode("odd").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("docs")), "token-pairs")
    same = written(_count_same(linked), "token-same")
    # One row for each id of the first vocabulary at most, so these fit in every task.
    best = same.union(pairs.select(F.shiftright("key", 32).alias("a"), "docs")).groupBy("a").agg(F.max("docs").alias("best"))
    size = len(ByteBpe.vocabulary(definition))
    same_docs, best_docs = _vector(same, size), _vector(best, size)
    frequent = most_frequent(pairs, "docs", most_shared).toArrow()
    keys, docs_of = (frequent.column(c).to_numpy() for c in ("key", "docs"))
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((same_docs, best_docs, np.append(keys[order], -1), np.append(docs_of[order], 0)))
    kept = ["doc_id", *COUNTS, "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same_docs, best_docs, keys, docs_of = shared.value
        for batch in batches:
            sums = np.zeros((2, batch.num_rows), np.int64)

            def add(row: np.ndarray, a: np.ndarray, docs: np.ndarray, times: np.ndarray) -> None:
                for total, value in zip(sums, ((docs == best_docs[a]) * times, docs * times)):
                    np.add.at(total, row, value)

            def flat(name: str) -> tuple[np.ndarray, ...]:
                lists = batch.column(name)
                return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy(), batch.column(f"{name}_times").flatten().to_numpy()

            row, a, times = flat("same")
            add(row, a, same_docs[a], times)
            row, pair, times = flat("odd")
            at = np.searchsorted(keys[:-1], pair)
            known = keys[at] == pair
            add(row[known], pair[known] >> 32, docs_of[at[known]], times[known])
            each = np.bincount(row[~known], minlength=batch.num_rows)
            yield pa.record_batch([*map(batch.column, kept), *map(pa.array, sums), list_column(pair[~known], each), list_column(times[~known], each)],
                                  [*kept, "n_best", "count_sum", "keys", "times"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", groups_sha256 string, n_best long, count_sum long, keys array<long>, times array<long>"
    rows = written(linked.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "token-sums")
    ranked = pairs.join(F.broadcast(best), F.shiftright("key", 32) == F.col("a"))
    values = ranked.select("key", F.when(F.col("docs") == F.col("best"), 1).otherwise(0).alias("n_best"), F.col("docs").alias("count_sum"))
    return add_rest(rows, values, ["n_best", "count_sum"]).select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How well the tokens of two vocabularies match in each document."""
    return align_tokenizers(spark.read.parquet(f"{root}/documents.parquet"), read_definition(name="byte_bpe_50k.json"), read_model())
