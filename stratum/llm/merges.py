"""Merging neighbouring symbols by ranked pairs, for many sequences at once, and character classes.

What the byte-pair encoders share. Sequences are flat numpy arrays with the end
of each one; short ones are merged side by side in tables, long ones with a heap.
"""

from __future__ import annotations

import heapq
import unicodedata

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

SPACE, LETTER, DIGIT, SIGN, ADDED = range(5)
LONG_FRAGMENT = 40
NEVER = 1 << 30


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 bytes are themselves, the others follow from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def character_classes() -> np.ndarray:
    """The class of each code point, as the patterns of the ``tokenizers`` library see it; surrogates,
    which no text holds, stand for added tokens.

    Python's Unicode tables tell most of them. Points that are unassigned there may be assigned in
    the library's version of Unicode, so those are looked up by its own patterns.
    """
    categories = "".join(unicodedata.category(chr(point)) for point in range(0x110000)).encode()
    group, kind = np.frombuffer(categories, np.uint8).reshape(-1, 2).T
    classes = np.full(0x110000, SIGN, np.uint8)
    for value, letter in ((SPACE, b"Z"), (LETTER, b"L"), (DIGIT, b"N")):
        classes[group == letter[0]] = value
    classes[[*b"\t\n\v\f\r\x85"]] = SPACE
    unknown = np.flatnonzero((group == ord("C")) & (kind == ord("n")))
    unknown = unknown[unknown < 0x40000]  # no characters beyond, but for tags and private use
    text = unknown.astype("<u4").tobytes().decode("utf-32-le")
    for value, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        for _, (start, end) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
            classes[unknown[start:end]] = value
    classes[0xD800:0xE000] = ADDED
    return classes


def spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... (count[0] of them), start[1], ..."""
    ends = np.cumsum(count)
    return np.repeat(start - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


class PairMerges:
    """A ranked list of merges: (left, right, rank, merged). Pairs may share a rank if they
    merge to the same symbol; of a repeated pair the first counts."""

    def __init__(self, merges: list[tuple[int, int, int, int]]):
        table = np.array(merges or [(-1, -1, 0, 0)], np.int64)
        self.pairs, first = np.unique(table[:, 0] << 32 | table[:, 1], return_index=True)
        self.ranks = table[first, 2]
        self.merged = np.zeros(table[:, 2].max() + 1, np.int64)
        self.merged[table[:, 2]] = table[:, 3]
        self._by_pair: dict[int, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def merge(self, symbols: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbols of all sequences in a row, and how many come before each sequence and in all.
        ``end`` has the end of each sequence in ``symbols``."""
        begin = np.concatenate([[0], end[:-1]]) if len(end) else end
        length = end - begin
        out, left = symbols.copy(), length.copy()
        order = np.argsort(length, kind="stable")
        short = int(np.searchsorted(length[order], LONG_FRAGMENT, "right"))
        for at in range(0, short, 20_000):
            rows = order[at:min(at + 20_000, short)]
            places = np.arange(length[rows[-1]])
            inside = places < length[rows, None]
            table = np.full(inside.shape, -1)
            table[inside] = symbols[spread(begin[rows], length[rows])]
            left[rows] = self._merge_table(table, length[rows])
            out[spread(begin[rows], left[rows])] = table[places < left[rows, None]]
        for row in order[short:]:
            merged = self._merge_long(symbols[begin[row]:end[row]].tolist())
            out[begin[row]:begin[row] + len(merged)], left[row] = merged, len(merged)
        return out[spread(begin, left)], np.concatenate([[0], np.cumsum(left)])

    def _merge_table(self, table: np.ndarray, left: np.ndarray) -> np.ndarray:
        """In each row merge the pair of the lowest rank, the leftmost of equals, until none is
        left. Changes ``table``; returns how many symbols each row has in the end."""
        left = left.copy()
        if table.shape[1] < 2:
            return left
        found = self._rank(table[:, :-1], table[:, 1:])
        ids, rows = table, np.arange(len(table))
        while len(rows):
            place = found.argmin(1)
            best = found[np.arange(len(found)), place]
            if not (go := best < NEVER).all():
                table[rows[~go], :ids.shape[1]] = ids[~go]
                ids, found, rows, place, best = ids[go], found[go], rows[go], place[go], best[go]
                if not len(rows):
                    break
            n, width = ids.shape
            stay = np.ones((n, width), bool)
            each = np.arange(n)
            ids[each, place] = self.merged[best]
            stay[each, place + 1] = False
            ids = ids[stay].reshape(n, width - 1)
            left[rows] -= 1
            if width == 2:
                table[rows, :1] = ids
                break
            stay = stay[:, 1:]
            found = found[stay].reshape(n, width - 2)
            has = place > 0
            found[each[has], place[has] - 1] = self._rank(ids[each[has], place[has] - 1], ids[each[has], place[has]])
            has = place < width - 2
            found[each[has], place[has]] = self._rank(ids[each[has], place[has]], ids[each[has], place[has] + 1])
        return left

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for one sequence of any length, with a heap and linked neighbours."""
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        self._by_pair = ranks = self._by_pair or dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        heap = [(r, i) for i in range(n - 1) if (r := ranks.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            best, i = heapq.heappop(heap)
            j = after[i] if ids[i] >= 0 else n
            if j >= n or ranks.get(ids[i] << 32 | ids[j]) != best:
                continue  # one of the two has been merged since
            ids[i], ids[j] = int(self.merged[best]), -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := ranks.get(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(heap, (r, a))
        return [k for k in ids if k >= 0]
