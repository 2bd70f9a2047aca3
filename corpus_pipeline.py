"""From raw documents to tokens: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes (spark, docs, root) and returns the documents it keeps, with the
columns of ``documents``; the last returns their token ids. ``run`` writes each
stage's result to the shared checkpoint folder and gives it to the next, so a
stage starts from a table and a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.bpe import encode_documents, read_definition
from stratum.llm.decontaminate import cut_passages
from stratum.llm.jaccard_join import similar_groups
from stratum.llm.quality import keep_good
from stratum.llm.tables import written
from stratum.llm.toxicity import drop_toxic


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality rules accept."""
    return keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Different texts that share an id count as different documents; of rows with the same id and
    text one stays. Rows without an id stay, as nothing tells them apart.
    """
    keyed = docs.where("doc_id is not null").withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = similar_groups(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id")
    first = (keyed.select("row_key", "doc_id").distinct().join(groups.distinct(), "row_key")
             .groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key"))
    unique = keyed.dropDuplicates(["row_key"]).join(first, "row_key", "left_semi")
    return unique.select(docs.columns).union(docs.where("doc_id is null"))


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    cut = cut_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, read_definition())


STAGES = [("quality rules", quality), ("toxicity", toxicity), ("near-duplicates", near_duplicates),
          ("benchmark decontamination", decontamination), ("BPE encoding", encoding)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-").lower())
    return docs
