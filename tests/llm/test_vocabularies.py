"""Token counts and the alignment of two tokenizers, against the tokenizers' own libraries."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stratum.llm import alignment, token_counts
from stratum.llm.alignment import align_tokenizers, read_model
from stratum.llm.bpe import read_definition
from stratum.llm.pretokens import META_SPACE
from stratum.llm.token_counts import count_tokens

# Made-up texts: signs, white space of all kinds, mixed scripts, special tokens and characters outside both vocabularies.
ODD = [None, "", " ", "   ", "\n\n", "a  b \n c\t", "It's they'll 's 'sx !'s ''s", "1234567890 12", "a<|endoftext|> b <|endoftext|>", "<s>x</s><0x41>",
       "中文 한글 हिन्दी éß\x00\x85 😀😀", "=" * 300 + "-" * 77, "abab" * 400, f"a{META_SPACE}b", "the same text", "the same text"]


def library(special_as_text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def made_up_texts(n):
    rnd = random.Random(4)
    parts = [" ", " ", "  ", "\n", "'s", "'ll", " the", "ing", " token", "Ab", "12", ".", "?!", "é", "中", "　", "😀", " word"]
    return ODD + ["".join(rnd.choices(parts, k=rnd.randint(1, 60))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(3)


@pytest.mark.parametrize("shared", [1 << 19, 20, 0])
def test_counts_equal_the_library(spark, shared, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK", 400)  # so that some texts are longer than a block
    texts = made_up_texts(300)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, texts), read_definition(name="byte_bpe_50k.json"), shared).collect()}
    tokenizer = library(False)
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def brute_force_alignment(texts):
    """Groups and links text by text, from the libraries' ids and the bytes of their tokens."""
    a_lib = library(True)
    b_lib = SentencePieceProcessor(model_proto=read_model())
    a_bytes = alignment.ByteBpe(read_definition(name="byte_bpe_50k.json")).token_bytes

    def b_bytes(k):
        piece = b_lib.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if b_lib.is_byte(k) else piece.replace(META_SPACE, " ").encode()

    rows = []
    for text in texts:
        ids = [a_lib.encode(" " + (text or ""), add_special_tokens=False).ids, b_lib.encode(text or "")]
        sizes = [[len(a_bytes[k]) for k in ids[0]], [len(b_bytes(k)) for k in ids[1]]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes[k] for k in ids[0]) != whole or b"".join(map(b_bytes, ids[1])) != whole:
            rows.append(([], []))
            continue
        groups, at, i, j = [], [0, 0], 0, 0
        group = ([], [])
        while i < len(ids[0]) or j < len(ids[1]):
            side = 0 if at[0] <= at[1] and i < len(ids[0]) else 1
            k = i if side == 0 else j
            group[side].append(ids[side][k])
            at[side] += sizes[side][k]
            i, j = i + (side == 0), j + (side == 1)
            if at[0] == at[1]:
                groups.append(group)
                group = ([], [])
        rows.append((groups, [(x, y) for g in groups for x in g[0] for y in g[1]]))
    docs = Counter(pair for _, links in rows for pair in set(links))
    best = {}
    for (a, _), n in docs.items():
        best[a] = max(best.get(a, 0), n)
    out = {}
    for i, (groups, links) in enumerate(rows):
        named = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[i] = (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                  sum(docs[p] == best[p[0]] for p in links), sum(docs[p] for p in links), sha256(named.encode()).hexdigest() if groups else "")
    return out


@pytest.mark.parametrize("shared", [1 << 19, 20, 0])
def test_alignment_equals_brute_force(spark, shared, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 400)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 30)
    texts = made_up_texts(300)
    got = align_tokenizers(documents(spark, texts), read_definition(name="byte_bpe_50k.json"), read_model(), shared).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == brute_force_alignment(texts)


def test_empty_tables_and_repeated_rows(spark):
    definition = read_definition(name="byte_bpe_50k.json")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(empty, definition).collect() == []
    assert align_tokenizers(empty, definition, read_model()).collect() == []
    docs = spark.createDataFrame([(None, "two words"), (3, "two words"), (3, "two words")], "doc_id long, text string")
    assert sorted((r.doc_id is not None, r.n_tokens) for r in count_tokens(docs, definition).collect()) == [(False, 2), (True, 2), (True, 2)]
    assert {(r.n_a, r.n_groups, r.n_best, r.count_sum) for r in align_tokenizers(docs, definition, read_model()).collect()} == {(2, 2, 2, 6)}
