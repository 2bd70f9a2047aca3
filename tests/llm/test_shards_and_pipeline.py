"""Shards of equal bytes, and the corpus pipeline from end to end."""

import importlib.util
from collections import defaultdict
from zlib import crc32

import pytest

from stratum.llm.kd_shards import shard_documents
from tests.conftest import data_root


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i, "é" * (i % 50), "hot" if i % 3 else f"s{i % 7}", i % 11) for i in range(3000)]
    rows += [(None, None, None, None)] * 3 + [(7, "same", "hot", 1)] * 500
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int").repartition(5)
    got = shard_documents(docs, 7, ["source", "doc_id"], keep=["text"]).collect()
    assert len(got) == len(rows)
    size, slots = defaultdict(int), defaultdict(list)
    for r in got:
        data = (r.text or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, crc32(data))
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(size) == list(range(7)) and max(size.values()) - min(size.values()) <= 4 * 116
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(docs.limit(0), 7, ["source"]).collect() == []
    assert {r.shard for r in shard_documents(docs, 1, ["source"]).collect()} == {0}


@pytest.mark.skipif(importlib.util.find_spec("corpus_pipeline") is None, reason="run from the repository's top folder")
@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_pipeline_keeps_columns_and_drops_copies(spark, table):
    import corpus_pipeline

    root = data_root(table)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    assert docs.groupBy("text").count().where("count > 1").isEmpty()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert tokens.count() == before and tokens.where("n_tokens = 0").isEmpty()


@pytest.mark.skipif(importlib.util.find_spec("corpus_pipeline") is None, reason="run from the repository's top folder")
def test_different_texts_that_share_an_id_stay(spark):
    import corpus_pipeline

    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "q r s t u v"), (2, "other words"), (2, "other words"), (None, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, corpus_pipeline.near_duplicates(spark, docs, "").collect()), key=str)
    assert kept == sorted([(1, "a b c d e f"), (2, "q r s t u v"), (2, "other words"), (None, "a b c d e f")], key=str)
