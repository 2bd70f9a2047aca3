"""Finding and cutting out benchmark passages with an FM-index of each part of the corpus.

The words of the texts in a task become numbers; their suffixes are sorted and
the word before each suffix is kept in a wavelet tree. A passage is then searched
backwards, word by word, by counting in the tree, for all passages at once and
in a time that does not depend on the amount of text. Positions of suffixes are
stored at regular distances only; an occurrence walks back to the next stored one.

Only runs of words that passages use, as long as the shortest passage, can hold an
occurrence, so other words are left out of the index; nothing is lost by that.
Passages longer than a window are searched as their windows of that many words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.llm.tables import id_and_text, written
from stratum.llm.words import ALPHANUMERIC, Words, bounded_rows, find_words, row_bounds, text_bytes

WINDOW = 10  # words
BLOCK_BYTES = 16 << 20  # of benchmark text searched at a time
SAMPLED = 8  # every so many positions are stored


class WaveletTree:
    """Counts how often a number occurs before a place of a sequence, one bit level at a time."""

    def __init__(self, values: np.ndarray, n_bits: int):
        self.levels: list[tuple[np.ndarray, int]] = []  # zeros before each place, zeros in all
        self.n_bits = n_bits
        for bit in range(n_bits - 1, -1, -1):
            one = values >> bit & 1
            zeros = np.concatenate([[0], np.cumsum(1 - one)]).astype(np.int32)
            self.levels.append((zeros, int(zeros[-1])))
            values = np.concatenate([values[one == 0], values[one == 1]])

    def rank(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many of the first ``place`` numbers are ``value``, for arrays of both."""
        start = np.zeros_like(place)
        for bit, (zeros, total) in zip(range(self.n_bits - 1, -1, -1), self.levels):
            one = (value >> bit & 1).astype(bool)
            start = np.where(one, total + start - zeros[start], zeros[start])
            place = np.where(one, total + place - zeros[place], zeros[place])
        return place - start


class FmIndex:
    """Index of a sequence of word numbers from 1 on; 0 ends a run of words and matches nothing."""

    def __init__(self, text: np.ndarray):
        ends = text == 0
        # Ends count as different from each other, so no two suffixes are equal.
        rank, step = np.where(ends, np.cumsum(ends), text + ends.sum()), 1
        rank = np.unique(rank, return_inverse=True)[1]
        while rank.max() < len(text) - 1:
            following = np.concatenate([rank[step:] + 1, np.zeros(step, np.int64)])[:len(text)]
            rank = np.unique(rank * (len(text) + 1) + following, return_inverse=True)[1]
            step *= 2
        suffixes = np.argsort(rank)
        self.before = text[suffixes - 1]
        self.first = np.searchsorted(np.sort(text), np.arange(text.max() + 2))
        self.tree = WaveletTree(self.before, max(1, int(text.max()).bit_length()))
        # Where a run begins there is no way further back.
        self.sampled = (suffixes % SAMPLED == 0) | (self.before == 0)
        self.stored = np.cumsum(self.sampled) - self.sampled
        self.positions = suffixes[self.sampled]
        self.n = len(text)

    def search(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``passages`` (padded with -1 in front) the range of suffixes that start with it."""
        low, high = np.zeros(len(passages), np.int64), np.full(len(passages), self.n)
        for words in passages.T[::-1]:
            known = (words < len(self.first) - 1) & (low < high)
            word = np.where(known & (words >= 0), words, 0)
            new = [self.first[word] + self.tree.rank(word, edge) for edge in (low, high)]
            low = np.where(words < 0, low, np.where(known, new[0], 0))
            high = np.where(words < 0, high, np.where(known, new[1], 0))
        return low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back until a stored position is met."""
        suffix, steps = suffix.copy(), np.zeros(len(suffix), np.int64)
        while len(far := np.flatnonzero(~self.sampled[suffix])):
            word = self.before[suffix[far]]
            suffix[far] = self.first[word] + self.tree.rank(word, suffix[far])
            steps[far] += 1
        return self.positions[self.stored[suffix]] + steps


class Passages(NamedTuple):
    """Windows of benchmark items as rows of word numbers, padded with -1 in front, in the order of their rarest words."""

    words: np.ndarray  # sorted hashes; number k+1 stands for words[k]
    windows: np.ndarray
    sizes: np.ndarray  # words of each window
    by_rarest: np.ndarray  # windows[by_rarest[w]:by_rarest[w + 1]] have w as their rarest word
    names: list[str]  # ids of the items
    owners: np.ndarray  # names[i] for i in owners[owned[k]:owned[k + 1]] hold window k
    owned: np.ndarray


def passages(items: pa.Table, size: int = WINDOW) -> Passages:
    """The distinct windows of ``items`` (item_id, text); a shorter item is one window, an empty one none."""
    column = items.column("text").combine_chunks()
    found = find_words(*text_bytes(column), ALPHANUMERIC)
    words, number = np.unique(found.hash, return_inverse=True)
    number = np.append(number + 1, -1).astype(np.int32)  # the last stands for padding
    bounds = row_bounds(found, len(column))
    n = np.diff(bounds)
    count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    item = np.repeat(np.arange(len(column)), count)
    first = np.repeat(bounds[:-1] - np.cumsum(count) + count, count) + np.arange(len(item))
    sizes = np.minimum(n[item], size)
    windows = np.empty((len(item), size), np.int32)
    for k in range(size):
        windows[:, k] = number[np.where(k < size - sizes, -1, first + k - size + sizes)]
    times = np.append(np.bincount(number[:-1], minlength=len(words) + 1), len(number))
    rarest, least = np.full(len(item), -1), np.full(len(item), len(number) + 1)
    for word in windows.T:
        rarer = times[word] < least
        rarest[rarer], least[rarer] = word[rarer], times[word[rarer]]
    order = np.lexsort([*windows.T, rarest])
    windows = windows[order]
    new = np.flatnonzero(np.concatenate([[True], (windows[1:] != windows[:-1]).any(1)])[:len(windows)])
    by_rarest = np.searchsorted(rarest[order][new], np.arange(len(words) + 2))
    return Passages(words, windows[new], sizes[order][new], by_rarest, list(map(str, items.column("item_id").to_pylist())),
                    item[order], np.append(new, len(windows)))


def _candidates(text: np.ndarray, known: Passages) -> np.ndarray:
    """Numbers of the windows whose words all occur in ``text``, found by their rarest words."""
    present = np.zeros(len(known.words) + 2, bool)
    present[text] = True
    present[0], present[-1] = False, True  # padding is always there
    used = np.flatnonzero(present[:-1])
    count = known.by_rarest[used + 1] - known.by_rarest[used]
    window = np.repeat(known.by_rarest[used] - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
    for k in range(known.windows.shape[1]):
        window = window[present[known.windows[window, k]]]
    return window


def _occurrences(found: Words, known: Passages) -> tuple[np.ndarray, np.ndarray]:
    """(first word, number of the window) of every occurrence of a window within one text."""
    at = np.minimum(np.searchsorted(known.words, found.hash), max(0, len(known.words) - 1))
    number = np.where(known.words[at] == found.hash, at + 1, 0) if len(known.words) else np.zeros(len(found.hash), np.int64)
    # Runs of known words within one row; shorter ones than any window cannot hold one.
    breaks = np.flatnonzero(np.concatenate([[True], (found.row[1:] != found.row[:-1]) | (number[1:] == 0) | (number[:-1] == 0), [True]])
                            ) if len(number) else np.zeros(1, np.int64)
    start, size = breaks[:-1], np.diff(breaks)
    keep = (size >= known.sizes.min(initial=WINDOW)) & (number[start] > 0)
    start, size = start[keep], size[keep]
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    slot = np.cumsum(size + 1) - size - 1  # each run is followed by a separator
    place = np.zeros(int((size + 1).sum()), np.int64)
    inside = np.ones(len(place), bool)
    inside[slot + size] = False
    place[inside] = np.repeat(start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    text = np.where(inside, number[place], 0)
    window = _candidates(text, known)
    if not len(window):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    index = FmIndex(text)
    low, high = index.search(known.windows[window])
    hit = np.flatnonzero(high > low)
    count = (high - low)[hit]
    suffixes = np.repeat(low[hit] - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
    return place[index.locate(suffixes)], np.repeat(window[hit], count)


def _covered(start: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie inside a span: overlapping spans merge."""
    change = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _blocks(benchmark: DataFrame) -> Iterator[tuple[Passages, bool]]:
    """The benchmark's windows in blocks of bounded size, each to be searched in one pass over the corpus,
    and whether a block is the last. Only one is in memory at a time."""
    items = benchmark.select(F.col("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES
    part = F.pmod(F.xxhash64("text"), F.lit(n))
    for k in range(n):
        yield passages(items.where(part == k).toArrow()), k == n - 1


def _find(column: pa.Array, known: Passages) -> tuple[Words, np.ndarray, list[set[str]]]:
    """The words of each text, which of them are hit, and the items found in each text."""
    found = find_words(*text_bytes(column), ALPHANUMERIC)
    start, window = _occurrences(found, known)
    items: list[set[str]] = [set() for _ in range(len(column))]
    for row, k in set(zip(found.row[start].tolist(), window.tolist())):
        items[row].update(known.names[i] for i in known.owners[known.owned[k]:known.owned[k + 1]])
    return found, _covered(start, known.sizes[window], len(found.row)), items


def _in_blocks(docs: DataFrame, benchmark: DataFrame, finish: Callable[..., pa.RecordBatch], schema: StructType | str) -> DataFrame:
    """Search each block of the benchmark in turn; ``finish`` makes the result of a part of the corpus
    from its rows, words, hit words and items. All columns travel in one, so their names never clash.
    What a block finds is written before the next one is sent out, so tasks hold one block at a time."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"),
                       F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("items"))

    def search(known: Broadcast, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for b in batches for p in bounded_rows(b)):
                words, hit, items = _find(part.column("text"), known.value)
                bounds = row_bounds(words, part.num_rows)
                for r, (bits, before) in enumerate(zip(part.column("hits").to_pylist(), part.column("items").to_pylist())):
                    if bits is not None:
                        n = bounds[r + 1] - bounds[r]
                        hit[bounds[r]:bounds[r + 1]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
                        items[r].update(before)
                if last:
                    yield finish(part.column("row"), part.column("text"), words, hit, items)
                else:
                    packed = [np.packbits(hit[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                    yield pa.record_batch([part.column("row"), part.column("text"), pa.array(packed, pa.binary()),
                                           pa.array(map(list, items), pa.list_(pa.string()))], ["row", "text", "hits", "items"])

        return run

    for block, last in _blocks(benchmark):
        known = docs.sparkSession.sparkContext.broadcast(block)
        if last:
            return rows.mapInArrow(search(known, last), schema)
        rows = written(rows.mapInArrow(search(known, last), rows.schema), "searched")
        known.destroy()


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items.

    Words are runs of ASCII letters and digits, with A-Z lower-cased, and other
    characters beyond ASCII. A window is ``WINDOW`` neighbouring words of a benchmark
    item (item_id, text), or a shorter item as a whole. Words inside an occurrence of
    a window are hit. ``items`` are the ids of the items with occurring windows, sorted as
    strings; items_sha256 is the digest of them joined by commas.

    Null and empty texts have no words; null and empty items have no windows.
    Rows may repeat on both sides; other columns are ignored.
    """

    def finish(row: pa.StructArray, text: pa.Array, words: Words, hit: np.ndarray, items: list[set[str]]) -> pa.RecordBatch:
        n_hit = np.bincount(words.row[hit], minlength=len(text))
        names = [sorted(x) for x in items]
        columns = {"doc_id": row.field("doc_id"), "n_words": pa.array(np.bincount(words.row, minlength=len(text))),
                   "n_hit": pa.array(n_hit), "n_items": pa.array(map(len, names), pa.int64()),
                   "items_sha256": pa.array([sha256(",".join(x).encode()).hexdigest() for x in names], pa.string()),
                   "contaminated": pa.array(n_hit > 0), "items": pa.array(names, pa.list_(pa.string()))}
        return pa.record_batch(list(columns.values()), list(columns))

    return _in_blocks(id_and_text(docs), benchmark, finish, "doc_id long, n_words long, n_hit long, n_items long, "
                      "items_sha256 string, contaminated boolean, items array<string>")


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of column ``text``, and all other columns as they were.

    Overlapping and neighbouring occurrences are cut as one span. A text without any
    word left after a cut is dropped; texts without an occurrence stay as they are.
    """
    schema = docs.schema

    def finish(row: pa.StructArray, text: pa.Array, words: Words, hit: np.ndarray, items: list[set[str]]) -> pa.RecordBatch:
        data, offsets = text_bytes(text)
        texts, keep = text.to_pylist(), np.ones(len(text), bool)
        edge = np.concatenate([[True], words.row[1:] != words.row[:-1]]) if len(hit) else hit
        previous = np.concatenate([[False], hit[:-1]]) if len(hit) else hit
        first = np.flatnonzero(hit & (edge | ~previous))
        last = np.flatnonzero(hit & ~np.concatenate([hit[1:] & ~edge[1:], [False]])) if len(hit) else first
        spans: dict[int, list[tuple[int, int]]] = {}
        for a, b in zip(first.tolist(), last.tolist()):
            spans.setdefault(int(words.row[a]), []).append((int(words.start[a]), int(words.end[b])))
        whole = np.bincount(words.row, minlength=len(text)) == np.bincount(words.row[hit], minlength=len(text))
        for r, cuts in spans.items():
            edges = [int(offsets[r]), *(x for cut in cuts for x in cut), int(offsets[r + 1])]
            texts[r] = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
            keep[r] = not whole[r]
        columns = [pa.array(texts, pa.string()) if f.name == "text" else row.field(k) for k, f in enumerate(schema)]
        return pa.record_batch(columns, schema.names).filter(pa.array(keep))

    return _in_blocks(docs, benchmark, finish, schema)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in all documents."""
    return find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
