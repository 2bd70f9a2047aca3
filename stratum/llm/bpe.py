"""Byte-pair encoding and decoding with forced boundaries.

Works from the definition file of a lower-casing, word-end BPE tokenizer (as the
``tokenizers`` library reads it) and gives the same ids. Two neighbouring bytes
that no vocabulary token holds side by side can never be merged, so a word is
cut there for certain; the fragments are encoded one by one and their ids
joined.

Texts are encoded many at a time: numpy finds the pieces that the tokenizer
never merges across (runs of letters, single digits, runs of signs), encodes
each distinct piece once and copies its ids to wherever it occurs.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratum.llm.merges import ADDED, DIGIT, LETTER, SPACE, PairMerges, byte_letters, character_classes, spread
from stratum.llm.tables import id_and_text
from stratum.llm.words import bounded_rows, mix, sequence_hashes

WORD_END = "</w>"
SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")  # pieces of their own after an apostrophe
TEXT_BYTES = 1 << 20  # encoded at a time


class WordBpe:
    """Encoder and decoder of one tokenizer definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab: dict[str, int] = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, k in (*vocab.items(), *added.items()):
            self.tokens[k] = token
        self.added = {token: chr(0xD800 + i) for i, token in enumerate(added)}
        self.added_ids = np.array(list(added.values()), np.int64)
        self.added_pattern = re.compile("|".join(map(re.escape, added))) if added else None

        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + WORD_END] for c in letters])
        self.merges = PairMerges([(vocab[a], vocab[b], k, vocab[a + b]) for k, (a, b) in enumerate(merges)])
        value = {c: b for b, c in enumerate(letters)}
        self.joined = np.zeros((256, 256), bool)
        for token in vocab:
            body = [value[c] for c in token.removesuffix(WORD_END)]
            self.joined[body[:-1], body[1:]] = True
        self.classes = character_classes()
        self.codes = mix(np.arange(1, 0x110001, dtype=np.uint64))

    def _plain(self, text: str | None) -> str:
        """The text as the tokenizer normalises it, with added tokens as one surrogate each."""
        text = text or ""
        parts = [text]
        if self.added_pattern and "<" in text and (found := self.added_pattern.findall(text)):
            parts = self.added_pattern.split(text)
            parts[1:] = [x for token, part in zip(found, parts[1:]) for x in (self.added[token], part)]
        # Each character is lower-cased by itself: no final sigma.
        return "".join(unicodedata.normalize("NFC", p).replace("\u03a3", "\u03c3").lower() for p in parts)

    def _pieces(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the runs that merges never cross."""
        kind = self.classes[chars]
        first = kind != SPACE
        first[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT) | (kind[1:] == ADDED)
        quote = np.flatnonzero(first & (chars == ord("'")))
        after = np.concatenate([chars, np.zeros(3, chars.dtype)])
        for suffix in SUFFIXES:
            hit = quote[np.all([after[quote + 1 + i] == ord(c) for i, c in enumerate(suffix)], axis=0)]
            first[hit + 1] = False
            rest = hit[hit + 1 + len(suffix) < len(chars)] + 1 + len(suffix)
            first[rest] |= kind[rest] == LETTER
        last = kind != SPACE
        last[:-1] &= first[1:] | (kind[1:] == SPACE)
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and len(texts)+1 offsets into them; null has none."""
        plain = [self._plain(t) for t in texts]
        chars = np.frombuffer(" ".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32)
        start, end = self._pieces(chars)
        _, one, which = np.unique(sequence_hashes(chars, start, end, self.codes), return_index=True, return_inverse=True)
        ids, id_start, id_count = self._encode_pieces(chars, start[one], end[one])
        count = id_count[which]
        first_char = np.cumsum([0] + [len(p) + 1 for p in plain])
        offsets = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(start, first_char)]
        return ids[spread(id_start[which], count)].astype("<u4"), offsets

    def _encode_pieces(self, chars: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of distinct pieces, with each piece's first position and number of ids."""
        added = self.classes[chars[start]] == ADDED
        size = np.where(added, 0, end - start)
        own = chars[spread(start, size)]
        data = np.frombuffer(own.tobytes().decode("utf-32-le").encode(), np.uint8)
        width = 1 + (own >= 0x80) + (own >= 0x800) + (own >= 0x10000)
        piece_end = np.concatenate([[0], np.cumsum(width)])[np.cumsum(size)]  # in bytes
        symbols = self.inner[data]
        closes = piece_end[size > 0] - 1
        symbols[closes] = self.final[data[closes]]
        cut = np.ones(len(data), bool)  # after this byte
        cut[:-1] = ~self.joined[data[:-1], data[1:]]
        cut[closes] = True
        fragment_end = np.flatnonzero(cut) + 1
        ids, ids_before = self.merges.merge(symbols, fragment_end)
        bounds = ids_before[np.searchsorted(fragment_end, piece_end, "right")]
        first = np.concatenate([[0], bounds[:-1]]) if len(bounds) else bounds
        count = bounds - first
        first[added], count[added] = len(ids) + chars[start[added]].astype(np.int64) - 0xD800, 1
        return np.concatenate([ids, self.added_ids]), first, count

    def encode_column(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Parts of a batch with the ids of their column ``text`` and the rows' offsets in them."""
        for part in bounded_rows(batch, size=TEXT_BYTES):
            yield part, *self.encode(part.column("text").to_pylist())

    def decode(self, ids: Iterable[int]) -> str:
        """Tokens joined by spaces, as for a tokenizer whose definition names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


_loaded: dict[int, WordBpe] = {}


def word_bpe(definition: str) -> WordBpe:
    """The tokenizer of a definition, kept for later tasks of the same process."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordBpe(definition)
    return _loaded[key]


def read_definition(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens and ids (little-endian uint32).

    A null or empty text has no tokens. Rows may repeat and doc_id may be null;
    other columns are ignored. The definition is sent to the tasks once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(shared.value)
        for part, ids, offsets in (x for b in batches for x in bpe.encode_column(b)):
            packed = [ids[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(offsets), pa.int64()),
                                   pa.array(packed, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """The texts of ``encode_documents``' ids, as doc_id, text; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(shared.value)
        for batch in batches:
            texts = [bpe.decode(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in batch.column("ids")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, and SHA-256 of the ids and of the decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(shared.value)
        for part, ids, offsets in (x for b in batches for x in bpe.encode_column(b)):
            own = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
            columns = [np.diff(offsets), [sha256(x.tobytes()).hexdigest() for x in own],
                       [sha256(bpe.decode(x.tolist()).encode()).hexdigest() for x in own]]
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, columns, (pa.int64(), pa.string(), pa.string()))],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' tokens and of the texts decoded from them, to compare tokenizer versions."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), read_definition())
