"""Pieces of text that two kinds of byte-pair tokenizers never merge across, and their tokens.

Both encoders give the ids of their libraries (``tokenizers`` and
``sentencepiece``) but work on flat numpy arrays: the pieces of many texts are
found at once, and each distinct piece is encoded once. A text is cut into
*stretches* before every space that follows a character other than white space.
No token of either tokenizer reaches over such a cut, so long texts can be worked
through in parts and equal stretches have equal tokens wherever they occur.
"""

from __future__ import annotations

import json

import numpy as np
from sentencepiece import SentencePieceProcessor

from stratum.llm.merges import ADDED, SPACE, PairMerges, byte_letters, character_classes, spread
from stratum.llm.words import mix

SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")  # pieces of their own with the apostrophe before them
GAP = 0xDFFF  # stands between texts and ends a run of white space
CHARACTER = 1 << 21  # and more: a character that is no piece
META_SPACE = "▁"  # how a piece vocabulary writes a space


def joined_chars(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts with a ``GAP`` after each, and where each text starts and all end."""
    chars = np.frombuffer((chr(GAP).join(texts) + chr(GAP)).encode("utf-32-le", "surrogatepass"), np.uint32)
    return chars, np.cumsum([0] + [len(t) + 1 for t in texts])


def utf8_bytes(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters in UTF-8, and how many bytes come before each character and in all."""
    width = 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)
    return np.frombuffer(chars.tobytes().decode("utf-32-le").encode(), np.uint8), np.concatenate([[0], np.cumsum(width)])


class ByteBpe:
    """A byte-level tokenizer by its definition: the pieces of its split pattern, and their ids."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.merges = PairMerges([(vocab[a], vocab[b], k, vocab[a + b]) for k, (a, b) in enumerate(spec["model"]["merges"])])
        self.special = [t["content"] for t in spec["added_tokens"]]
        letters = byte_letters()
        value = {c: b for b, c in enumerate(letters)}
        self.first = np.array([vocab[c] for c in letters])
        self.token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, k in vocab.items():
            if token not in self.special:
                self.token_bytes[k] = bytes(value[c] for c in token)
        self.token_size = np.array(list(map(len, self.token_bytes)))
        self.classes = character_classes()
        self.codes = mix(np.arange(1, 0x110001, dtype=np.uint64))

    @staticmethod
    def vocabulary(definition: str) -> dict[str, int]:
        return json.loads(definition)["model"]["vocab"]

    def mark_special(self, text: str) -> str:
        """The text with one surrogate for each special token that it spells out."""
        for k, token in enumerate(self.special):
            if token in text:
                text = text.replace(token, chr(0xD800 + k))
        return text

    def pieces(self, chars: np.ndarray) -> np.ndarray:
        """Where each piece starts; a surrogate is a piece of its own. The last character is a ``GAP``."""
        kind = self.classes[chars]
        first = np.ones(len(chars) + 1, bool)
        first[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == ADDED)
        # An apostrophe alone takes a short suffix with it, unless a space before it belongs to it.
        quote = np.flatnonzero((chars == ord("'")) & first[:-1] & first[1:])
        quote = quote[(quote == 0) | (chars[quote - 1] != 0x20)]
        after = np.concatenate([chars, np.zeros(3, chars.dtype)])
        for suffix in SUFFIXES:
            hit = quote[np.all([after[quote + 1 + i] == ord(c) for i, c in enumerate(suffix)], axis=0)]
            first[hit + 1] = False
            first[hit + 1 + len(suffix)] = True
        # The last of several spaces goes with what follows; other white space stands alone there.
        follows = np.flatnonzero(first[1:-1] & (kind[:-1] == SPACE) & (kind[1:] != ADDED) & (kind[1:] != SPACE))
        first[follows] = True
        first[follows[chars[follows] == 0x20] + 1] = False
        return np.flatnonzero(first[:-1])

    def encode(self, chars: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces chars[start:start+size], which hold no surrogates, and how many ids come
        before each piece and in all."""
        data, before = utf8_bytes(chars[spread(start, size)])
        return self.merges.merge(self.first[data], before[np.cumsum(size)])


class PieceBpe:
    """A piece tokenizer with byte fallback by its model file: ids of texts whose spaces are kept."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        own = [k for k in ids if not (library.is_byte(k) or library.is_control(k) or library.is_unknown(k) or library.is_unused(k))]
        pieces = {library.id_to_piece(k): k for k in own}
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.token_bytes = [b""] * len(ids)
        for piece, k in pieces.items():
            self.token_bytes[k] = piece.replace(META_SPACE, " ").encode()
        for b, k in enumerate(self.bytes):
            self.token_bytes[k] = bytes([b])
        self.token_size = np.array(list(map(len, self.token_bytes)))
        # Other characters stand for themselves, above all ids: a merge may still hold them.
        self.symbol = np.arange(CHARACTER, CHARACTER + 0x110000)
        for piece, k in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = k
        symbols = {c: int(self.symbol[ord(c)]) for piece in pieces for c in piece} | pieces
        self.symbol[0x20] = self.symbol[ord(META_SPACE)]
        ranked = sorted((p for p in pieces if len(p) > 1), key=lambda p: -library.get_score(pieces[p]))
        self.merges = PairMerges([(symbols[p[:i]], symbols[p[i:]], rank, pieces[p]) for rank, p in enumerate(ranked)
                                  for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols])

    def encode(self, chars: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the stretches chars[start:start+size], and how many ids come before each and in all."""
        merged, before = self.merges.merge(self.symbol[chars[spread(start, size)]], np.cumsum(size))
        lone = merged >= CHARACTER
        if not lone.any():
            return merged, before
        data, width_before = utf8_bytes((merged[lone] - CHARACTER).astype(np.uint32))
        width = np.ones(len(merged), np.int64)
        width[lone] = np.diff(width_before)
        out = np.repeat(merged, width)
        out[np.repeat(lone, width)] = self.bytes[data]
        return out, np.concatenate([[0], np.cumsum(width)])[before]
