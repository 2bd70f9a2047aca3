"""Words and word windows of whole text columns, found with numpy on Arrow's own bytes.

The functions look at the bytes of all texts of an Arrow batch at once, so
their cost per text does not depend on how long the text is, and no Python
object is made per word. A word is a run of bytes of a given class; as UTF-8
bytes of non-ASCII characters are all 128 or more, ASCII classes can be told
apart byte by byte. Words are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Words between ASCII white space: [^\x20\x09-\x0D]+
SPACED = np.ones(256, bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Words of ASCII letters and digits and of any non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20
_random = np.random.default_rng(20240501)
BYTE_CODES = _random.integers(0, 2**64, 256, np.uint64)
_FOLDED = BYTE_CODES[_LOWER]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEPS = _random.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK = 1 << 20


class Words(NamedTuple):
    """One entry per word, in text order: byte range, row of the column, hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and its rows' offsets in them; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def bounded_rows(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 20,
                 rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``rows`` rows and ``size`` bytes of text, or one row if that
    is longer, so that what is worked out for each row and byte stays small."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        end = min(end, at + rows)
        yield batch.slice(at, end - at)
        at = end


_CUT = re.compile(r"(?<=\S) ")


def text_parts(text: str, size: int) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut before spaces that follow other characters
    than white space: words and the tokens of most tokenizers never reach over such a cut."""
    at = 0
    while len(text) - at > size and (cut := _CUT.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


_powers: list[np.ndarray] = []


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        inverse = pow(_BASE, -1, 2**64)
        _powers[:] = [np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]))
                      for b in (_BASE, inverse)]
    return _powers[0], _powers[1]


def _long_hash(data: np.ndarray, codes: np.ndarray) -> np.uint64:
    """The hash sum of one word that is longer than a chunk, piece by piece."""
    powers, _ = _powers_of_base(_CHUNK)
    total = 0
    for at in range(0, len(data), _CHUNK):
        piece = codes[data[at:at + _CHUNK]]
        total += int((piece * powers[:len(piece)]).sum(dtype=np.uint64)) * pow(_BASE, at, 2**64)
    return np.uint64(total % 2**64)


def sequence_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of the sequences data[start:end], which do not overlap; ``codes`` has a random
    number for each value."""
    out = np.empty(len(start), np.uint64)
    powers, inverses = _powers_of_base(_CHUNK)
    i = 0
    while i < len(start):
        lo = start[i]
        if end[i] - lo > _CHUNK:
            out[i] = _long_hash(data[lo:end[i]], codes)
            i += 1
            continue
        j = int(np.searchsorted(end, lo + _CHUNK, "right"))  # the words that end within the chunk
        size = end[j - 1] - lo
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[lo:lo + size]] * powers[:size], out=sums[1:])
        out[i:j] = (sums[end[i:j] - lo] - sums[start[i:j] - lo]) * inverses[start[i:j] - lo]
        i = j
    return mix(out + (end - start).astype(np.uint64) * np.uint64(_BASE))


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, lower: bool = True) -> Words:
    """Every word of every row. ``letters`` says for each byte whether it is part of a word;
    with ``lower``, A-Z count as a-z in the hashes."""
    inside = letters[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, row, sequence_hashes(data, start, end, _FOLDED if lower else BYTE_CODES))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring word hashes, whatever rows they belong to."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _STEPS[0]
    for k in range(1, size):
        total += words[k:k + n] * _STEPS[k % len(_STEPS)] ^ np.uint64(k)
    return mix(total)


def row_bounds(words: Words, rows: int) -> np.ndarray:
    """rows+1 positions: the words of row r are words[bounds[r]:bounds[r+1]]."""
    return np.searchsorted(words.row, np.arange(rows + 1))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its ``size``-word windows.

    A row with fewer words has one: the hash of its whole sequence. A row
    without words has none.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, SPACED)
    windows = window_hashes(words.hash, size)
    bounds = row_bounds(words, len(column))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(windows[a:b - size + 1])
        elif b > a:
            yield window_hashes(words.hash[a:b], b - a) + np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)
