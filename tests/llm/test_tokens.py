"""Encoding against the tokenizers library, decoding, and the token store's round trip."""

import os
import random
import zlib
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from stratum.llm.bpe import decode_documents, encode_documents, read_definition, token_digests, word_bpe
from stratum.llm.token_store import fetch, list_documents, write_store

# Made-up texts: signs, mixed scripts, added tokens and runs without any boundary.
ODD = [None, "", " \n\t", "It's 42 o'clock, they'll've gone!", "ΣΑΣ İstanbul é é ﬁ", "a<|endoftext|>b<|startoftext|>",
       "<|endoftext", "''s 's'still", "x" * 3000, "thing" * 500, "中文 한글 été\x1cñ\x85ü", "tab\tthe 1234 ½"]


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def random_texts(n):
    rnd = random.Random(8)
    letters = "aeinrstéßΣ'’.,!12 \n中́<|>"
    return ["".join(rnd.choices(letters, k=rnd.randint(0, 60))) for _ in range(n)]


def test_ids_equal_the_library():
    texts = ODD + random_texts(3000)
    ids, offsets = word_bpe(read_definition()).encode(texts)
    want = library().encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [w.ids for w in want]


def test_digests_and_decoding(spark):
    texts, lib = ODD + random_texts(30), library()
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    want = {}
    for i, t in enumerate(texts):
        ids = lib.encode(t or "", add_special_tokens=False).ids
        text = lib.decode(ids, skip_special_tokens=False)
        want[i] = (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(text.encode()).hexdigest(), text)
    got = {r.doc_id: tuple(r)[1:] for r in token_digests(docs, read_definition()).collect()}
    assert got == {i: w[:3] for i, w in want.items()}
    decoded = decode_documents(encode_documents(docs, read_definition()), read_definition())
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: w[3] for i, w in want.items()}


def test_store_returns_what_it_was_given(spark, tmp_path):
    texts, lib = ODD + random_texts(300), library()
    ids = [None, None, 7, 7, 7, -5, 2**62, *range(100, 100 + len(texts) - 7)]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(3)
    path = str(tmp_path / "store")
    write_store(docs, read_definition(), path, end_id=2, shard_tokens=500)
    got = sorted(map(tuple, list_documents(spark, path).collect()), key=lambda r: r[1])
    tokens = [lib.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    crc = [zlib.crc32(np.array(t, "<u4").tobytes()) for t in tokens]
    assert sorted((r[0] is not None, r[0] or 0, r[2], r[3]) for r in got) == sorted(
        (i is not None, i or 0, len(t), c) for i, t, c in zip(ids, tokens, crc))
    assert [r[1] for r in got] == [sum(r[2] for r in got[:k]) for k in range(len(got))]  # no gap, no overlap
    order = [(r[0] is not None, r[0] or 0) for r in got]
    assert order == sorted(order)
    found = fetch(spark, path, [150, 7, 151, 99, 2**62, 10**15]).collect()
    assert sorted(r.doc_id for r in found) == [7, 7, 7, 150, 151, 2**62]
    assert {tuple(r.tokens) for r in found} <= {tuple(t) for t in tokens}


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_store(docs, read_definition(), str(tmp_path / "none"))
    assert list_documents(spark, str(tmp_path / "none")).collect() == []
    assert token_digests(docs, read_definition()).collect() == []
