"""Shards of equal bytes whose documents lie close together in their metadata.

A k-d tree is built over metadata columns. Each node is split along the column in
which its documents spread most, at the weighted quantile that gives both
sides their share of the bytes, until a node is one shard. The quantiles of
all nodes of a level are found together by counting bytes in ever finer
intervals, so every document counts and no node is gathered anywhere. Rows that
are equal in a column are ordered by a hash, so a value that a third of all rows
have can be split like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stratum.llm.tables import written

INTERVALS = 512
VALUE_BITS, TIE_BITS = 20, 32
ROW_BYTES = 16  # of a document besides its text
SLOT_ROWS = 200_000  # numbered in one task


@dataclass
class Node:
    shards: int
    first: int  # number of its first shard
    column: str = ""
    split: int = 0
    sides: tuple[Node, Node] | None = None


def _place(node: Node) -> Column:
    """The number of the first shard of a row's node, as far as the tree is built."""
    if node.sides is None:
        return F.lit(node.first)
    return F.when(F.col(node.column) < node.split, _place(node.sides[0])).otherwise(_place(node.sides[1]))


def _coordinates(docs: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column as a long: its value's place between the column's ends, then a hash for ties."""
    numeric = [c for c in columns if isinstance(docs.schema[c].dataType, NumericType)]
    ends = docs.agg(F.lit(0), *(f(F.col(c).cast("double")).alias(f"{f.__name__}_{c}") for c in numeric for f in (F.min, F.max))).first()
    tie = F.monotonically_increasing_id()
    out = []
    for k, c in enumerate(columns):
        if c in numeric:
            low, high = ends[f"min_{c}"] or 0.0, ends[f"max_{c}"] or 0.0
            value = (F.col(c).cast("double") - low) / max(high - low, 1e-9) * (2**VALUE_BITS - 1)
        else:
            value = F.pmod(F.xxhash64(F.col(c)), F.lit(2**VALUE_BITS))
        value = F.coalesce(value.cast("long"), F.lit(0))
        out.append((F.shiftleft(value, TIE_BITS) + F.pmod(F.xxhash64(tie, F.lit(k)), F.lit(2**TIE_BITS))).alias(f"at_{k}"))
    return out


def _split_level(rows: DataFrame, root: Node, open_: dict[int, Node], n_columns: int) -> None:
    """Find column and place of the split of all ``open_`` nodes."""
    rows = rows.withColumn("node", _place(root)).where(F.col("node").isin(list(open_)))
    names = [f"at_{k}" for k in range(n_columns)]
    spread = rows.groupBy("node").agg(F.sum("size").alias("size"), *(f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.min, F.max)))
    low, high, need = {}, {}, {}
    for node in open_.values():
        node.column = names[0]  # stays so where a node has no rows
    for r in spread.collect():
        node = open_[r.node]
        node.column = max(names, key=lambda c: (r[f"max_{c}"] >> TIE_BITS) - (r[f"min_{c}"] >> TIE_BITS))
        low[r.node], high[r.node] = r[f"min_{node.column}"], r[f"max_{node.column}"] + 1
        need[r.node] = r["size"] * (node.shards // 2) / node.shards  # bytes still to go to the first side
        node.split = high[r.node]
    while low:
        # One row a node, joined so that the tree is evaluated once for each document.
        searched = rows.sparkSession.createDataFrame(
            [(k, names.index(open_[k].column), low[k], max(1, -(-(high[k] - low[k]) // INTERVALS))) for k in low],
            "node int, at int, start long, width long")
        parts = (rows.join(F.broadcast(searched), "node").withColumn("value", F.get(F.array(*names), F.col("at")))
                 .where((F.col("value") >= F.col("start")) & (F.col("value") < F.col("start") + F.col("width") * INTERVALS))
                 .groupBy("node", F.expr("(value - start) div width").alias("part"))
                 .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect())
        by_node: dict[int, list] = {k: [] for k in low}
        for p in sorted(parts, key=lambda p: p.part):
            by_node[p.node].append(p)
        for k, own in by_node.items():
            step = max(1, -(-(high[k] - low[k]) // INTERVALS))
            for p in own:
                if p["size"] > need[k]:
                    break
                need[k] -= p["size"]
            else:
                del low[k]
                continue
            begin = low[k] + p.part * step
            if step == 1 or p.n == 1:  # one row decides: it goes where it leaves the smaller error
                open_[k].split = begin + step if need[k] > p["size"] / 2 else begin
                del low[k]
            else:
                low[k], high[k] = begin, min(high[k], begin + step)
    for node in open_.values():
        half = node.shards // 2
        node.sides = (Node(half, node.first), Node(node.shards - half, node.first + half))


def shard_documents(docs: DataFrame, n_shards: int, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Per row of ``docs`` (doc_id, text and the metadata ``columns``): doc_id, size, text_crc32,
    shard (0 to n_shards-1), slot (gapless from 0 in each shard), and the columns named in ``keep``.

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``; shards get equal shares of the
    total, up to the size of single documents. A null text counts as empty, a null
    in a column as its smallest value. Rows may repeat and are placed one by one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                               *_coordinates(docs, columns), F.struct(F.lit(0).alias("_"), *keep).alias("kept")), "coordinates")
    root = Node(n_shards, 0)
    level = {0: root} if n_shards > 1 else {}
    while level:
        _split_level(rows, root, level, len(columns))
        level = {side.first: side for node in level.values() for side in node.sides or () if side.shards > 1}
    placed = rows.withColumn("shard", _place(root)).withColumn(
        "part", F.pmod(F.xxhash64("at_0"), F.lit(1 + rows.count() // SLOT_ROWS)))
    # Parts of a shard are numbered in tasks of their own; each continues where the one before ends.
    counts = placed.groupBy("shard", "part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "at_0"))
    return (placed.withColumn("number", number).join(counts.withColumn("before", before), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                    (F.col("before") + F.col("number") - 1).cast("long").alias("slot"), *(f"kept.{c}" for c in keep)))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal bytes, close in source, language, length and id."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return (shard_documents(docs, 40, ["source", "lang", "n_chars", "doc_id"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
