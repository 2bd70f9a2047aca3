"""Similarity join of texts on their word n-grams, and the groups it links.

Two texts link when the Jaccard similarity of their sets of distinct n-grams
reaches a threshold. The join never compares all texts:

* Texts with equal sets are one class from the start, however many copies it has.
* A set's n-grams are put in one global order, rare ones first. Similar sets
  must then share an n-gram within a short prefix of each, so only prefixes
  are shuffled and joined. The order comes from counts over all texts, kept in
  a table of fixed size; its collisions cost speed and never a link.
* Length and position of the shared n-gram bound the similarity that a pair
  can reach; most pairs end there. A suffix filter then compares n-gram counts
  by value range, which bound how much two sets differ.
* What is left is verified once a pair, on the whole sets.

A prefix n-gram that many similar texts share does not make a pair for each
two of them. Its texts are paired with the most typical of them, the one that
meets the n-gram earliest in its order. Each text is first compared with the
typical text it shares most prefix n-grams with, then with others that are in
another group still, and at last texts that both leave in different groups are
compared with each other, so groups stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.tables import id_and_text, written
from stratum.llm.words import bounded_rows, mix, shingle_sets
from stratum.operators.graph import linked_components

COUNTERS = 1 << 20  # size of the table of n-gram counts
SLICES = 64
RANGES = 64  # value ranges of the suffix filter
MARKS = 1 << 23  # size of the table that marks the texts to verify


def _set_key(grams: np.ndarray) -> int:
    """A signed 64-bit digest of a set."""
    both = np.array([grams.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(grams))], np.uint64)
    return int(mix(both * np.array([3, 5], np.uint64)).sum(dtype=np.uint64).astype(np.int64))


def _describe(gram_words: int):
    """Per text its set's size, digest and counts by value range; at last the task's n-gram counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.uint32)
        names = ["doc_id", "set_key", "set_size", "ranges", "slice", "counts"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
        for batch in (part for b in batches for part in bounded_rows(b)):
            sets = list(shingle_sets(batch.column("text"), gram_words))
            grams = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            totals += np.bincount((grams % COUNTERS).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
            shift = np.uint64(64 - RANGES.bit_length() + 1)
            ranges = [np.minimum(np.bincount((s >> shift).astype(np.int64), minlength=RANGES), 255)
                      .astype(np.uint8).tobytes() for s in sets]
            n = len(sets)
            columns = [batch.column("doc_id"), [_set_key(s) if len(s) else 0 for s in sets], [len(s) for s in sets],
                       ranges, [None] * n, [None] * n]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        if totals.any():
            parts = [p.tobytes() for p in np.split(totals, SLICES)]
            columns = [*[[None] * SLICES] * 4, list(range(SLICES)), parts]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of summed counts for each slice, however many tasks have counted."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            part = np.frombuffer(counts.as_buffer(), np.uint32)
            sums[k] = sums.get(k, 0) + part.astype(np.int64)
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                          ["slice", "counts"])


def _gram_counts(described: DataFrame) -> np.ndarray:
    """How often each counter's n-grams occur in the whole corpus: a table of fixed size."""
    slices = (described.where("slice is not null").select("slice", "counts").repartition(SLICES, "slice")
              .mapInArrow(_sum_counts, "slice int, counts binary").collect())
    totals = np.zeros((SLICES, COUNTERS // SLICES), np.int64)
    for row in slices:
        totals[row.slice] = np.frombuffer(row.counts, np.int64)
    return totals.reshape(-1)


def _prefixes(gram_words: int, percent: int, counts):
    """Each text's rarest n-grams, as many as similar texts must share one of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.minimum(counts.value, (1 << 20) - 1).astype(np.uint64) << np.uint64(44)
        seen: set[int] = set()  # copies of a text add nothing
        for batch in (part for b in batches for part in bounded_rows(b)):
            found = []
            for grams in shingle_sets(batch.column("text"), gram_words):
                n = len(grams)
                if n == 0 or (key := _set_key(grams)) in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(key)
                order = np.argsort(rank[(grams % COUNTERS).astype(np.int64)] | grams >> np.uint64(20), kind="stable")
                first = grams[order[:n - (percent * n + 99) // 100 + 1]]
                found.append((first, key, n))
            if found:
                lengths = [len(f) for f, _, _ in found]
                yield pa.record_batch([
                    pa.array(np.concatenate([f for f, _, _ in found]).view(np.int64)),
                    pa.array(np.repeat(np.array([k for _, k, _ in found], np.int64), lengths)),
                    pa.array(np.repeat(np.array([n for _, _, n in found], np.int32), lengths)),
                    pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])),
                ], ["gram", "set_key", "set_size", "place"])

    return run


def _may_link(percent: int, size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
    """Length and position filter, for the first n-gram that two sets share."""
    size_a, size_b = size_a.cast("long"), size_b.cast("long")
    most = F.least(size_a - place_a, size_b - place_b)
    return ((100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
            & ((100 + percent) * most >= percent * (size_a + size_b)))


def _suffix_filter(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, RANGES).astype(np.int32)
                    for c in ("a_ranges", "b_ranges"))
            total = sum(batch.column(c).to_numpy().astype(np.int64) for c in ("a_size", "b_size"))
            shared = (percent * total + 99 + percent) // (100 + percent)
            keep = np.abs(a - b).sum(1) <= total - 2 * shared
            yield batch.filter(pa.array(keep)).drop_columns(["a_ranges", "b_ranges"])

    return run


def _sets_of_marked(gram_words: int, marks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = marks.value
        marked = (b.filter(pa.array(wanted[b.column("mark").to_numpy()])) for b in batches)
        for batch in (part for b in marked for part in bounded_rows(b)):
            sets = [s for s in shingle_sets(batch.column("text"), gram_words) if len(s)]
            yield pa.record_batch([pa.array([_set_key(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([s.tobytes() for s in sets], pa.binary())], ["set_key", "set_size", "grams"])

    return run


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("a_grams"), batch.column("b_grams")):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(a) + len(b) - len(np.union1d(a, b))
                keep.append((100 + percent) * shared >= percent * (len(a) + len(b)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


class _Join:
    """The steps of one join; ``docs`` has doc_id and text only."""

    def __init__(self, docs: DataFrame, gram_words: int, percent: int):
        self.docs, self.gram_words, self.percent = docs, gram_words, percent
        self.spark: SparkSession = docs.sparkSession
        described = written(docs.mapInArrow(
            _describe(gram_words),
            "doc_id long, set_key long, set_size long, ranges binary, slice int, counts binary"), "described")
        self.rows = described.where("slice is null").drop("slice", "counts")
        self.counts = _gram_counts(described)
        self.classes = written(
            self.rows.where("set_size > 0 and doc_id is not null").groupBy("set_key", "set_size")
            .agg(F.min("doc_id").alias("doc_id"), F.first("ranges").alias("ranges")), "classes")

    def shared_prefixes(self) -> DataFrame:
        """Prefix n-grams of two texts or more: each text's entry beside that of the most typical text."""
        # Texts without an id are in no class, so they cannot stand for others either.
        entries = self.docs.where("doc_id is not null").mapInArrow(
            _prefixes(self.gram_words, self.percent, self.spark.sparkContext.broadcast(self.counts)),
            "gram long, set_key long, set_size int, place int")
        by_gram = Window.partitionBy("gram").orderBy("place", "set_size", "set_key")
        hub = F.first(F.struct("set_key", "set_size", "place")).over(by_gram)
        return written(entries.withColumn("hub", hub)
                       .where("hub.set_key != set_key or hub.set_size != set_size")
                       .select("gram", "set_key", "set_size", "place", F.col("hub.set_key").alias("hub_key"),
                               F.col("hub.set_size").alias("hub_size"), F.col("hub.place").alias("hub_place")), "prefixes")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Of candidate pairs (a_key, a_size, b_key, b_size), those that are similar, as nodes (a, b)."""
        for side in "ab":
            pairs = pairs.join(self.classes.select(
                F.col("set_key").alias(f"{side}_key"), F.col("set_size").alias(f"{side}_size"),
                F.struct("doc_id", "set_key").alias(side), F.col("ranges").alias(f"{side}_ranges")),
                [f"{side}_key", f"{side}_size"])
        node = "struct<doc_id:long,set_key:long>"
        pairs = pairs.select("a", "b", "a_size", "b_size", "a_ranges", "b_ranges")
        pairs = written(pairs.mapInArrow(_suffix_filter(self.percent), f"a {node}, b {node}, a_size long, b_size long"), "pairs")
        sets = self._sets(pairs)
        for side in "ab":
            pairs = pairs.withColumn("set_key", F.col(f"{side}.set_key")).withColumn("set_size", F.col(f"{side}_size"))
            pairs = pairs.join(sets.withColumnRenamed("grams", f"{side}_grams"), ["set_key", "set_size"]).drop("set_key", "set_size")
        return written(pairs.select("a", "b", "a_grams", "b_grams").mapInArrow(_verify(self.percent), f"a {node}, b {node}"), "links")

    def _sets(self, pairs: DataFrame) -> DataFrame:
        """The n-gram sets of the texts in ``pairs``. A table of fixed size marks them, so that
        other texts are neither taken apart nor shuffled."""
        mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).cast("int")
        used = (pairs.select("a.doc_id").union(pairs.select("b.doc_id")).select(mark.alias("mark")).distinct().toArrow())
        marks = np.zeros(MARKS, bool)
        marks[used.column("mark").to_numpy()] = True
        return (self.docs.select("text", mark.alias("mark"))
                .mapInArrow(_sets_of_marked(self.gram_words, self.spark.sparkContext.broadcast(marks)),
                            "set_key long, set_size long, grams binary")
                .join(pairs.select("a.set_key").union(pairs.select("b.set_key")).distinct(), "set_key", "left_semi"))

    def components(self, links: DataFrame) -> DataFrame:
        """(set_key, set_size, component) of every class."""
        found = linked_components(links, "a", "b")
        return (self.classes.join(found.select(F.col("node.set_key").alias("set_key"), F.col("node.doc_id").alias("doc_id"),
                                               "component"), ["set_key", "doc_id"], "left")
                .select("set_key", "set_size", F.coalesce("component", F.struct("doc_id", "set_key")).alias("component")))


def _still_apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Candidate pairs whose texts are in different groups so far."""
    for side in "ab":
        pairs = pairs.join(components.toDF(f"{side}_key", f"{side}_size", f"{side}_component"), [f"{side}_key", f"{side}_size"])
    return pairs.where("a_component != b_component").select("a_key", "a_size", "b_key", "b_size")


def _pairs_across(shared: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of one prefix n-gram whose texts are in different groups so far."""
    own = components.withColumn("set_size", F.col("set_size").cast("int"))
    hubs = own.toDF("hub_key", "hub_size", "hub_component")
    placed = written(shared.join(own, ["set_key", "set_size"]).join(hubs, ["hub_key", "hub_size"])
                     .select("gram", "set_key", "set_size", "place", "component",
                             (F.col("component") != F.col("hub_component")).alias("apart")), "placed")
    a, b = placed.where("apart").alias("a"), placed.alias("b")
    return (a.join(b, F.expr("a.gram = b.gram and a.component != b.component and (not b.apart or a.set_key < b.set_key)")
                   & _may_link(percent, F.col("a.set_size"), F.col("a.place"), F.col("b.set_size"), F.col("b.place")))
            .select(F.col("a.set_key").alias("a_key"), F.col("a.set_size").cast("long").alias("a_size"),
                    F.col("b.set_key").alias("b_key"), F.col("b.set_size").cast("long").alias("b_size")).distinct())


def similar_groups(docs: DataFrame, gram_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased;
    a text's set holds its distinct ``gram_words``-word shingles, or its whole
    sequence if it has fewer words. Texts link when ``100 * shared >= percent * union``;
    component_id is the smallest doc_id reachable by links.

    A null text and a text without words have an empty set and link with nothing.
    Rows may repeat: each is returned, and rows of equal texts share a group even
    when they share a doc_id. A row without doc_id belongs to the group of its
    exact copies, or to none (null). Other columns are ignored.
    """
    join = _Join(id_and_text(docs), gram_words, percent)
    shared = join.shared_prefixes()
    near_hub = written(
        shared.where(_may_link(percent, F.col("set_size"), F.col("place"), F.col("hub_size"), F.col("hub_place")))
        .groupBy(F.col("set_key").alias("a_key"), F.col("set_size").cast("long").alias("a_size"),
                 F.col("hub_key").alias("b_key"), F.col("hub_size").cast("long").alias("b_size"))
        .agg(F.count(F.lit(1)).alias("shared")), "near_hub")
    closest = near_hub.groupBy("a_key", "a_size").agg(F.max(F.struct("shared", "b_key", "b_size")).alias("b"))
    links = join.links(closest.select("a_key", "a_size", "b.b_key", "b.b_size"))
    links = links.union(join.links(_still_apart(near_hub, join.components(links))))
    links = links.union(join.links(_pairs_across(shared, join.components(links), percent)))
    groups = join.components(links).select("set_key", "set_size", F.col("component.doc_id").alias("component_id"))
    return (join.rows.join(groups, ["set_key", "set_size"], "left")
            .select("doc_id", F.col("set_size").alias("n_shingles"),
                    F.when(F.col("set_size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, similarity 0.8 or more."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))
