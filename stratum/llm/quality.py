"""Quality rules: boosted trees over document statistics decide which texts are worth keeping.

Every text is described by counts that take its whole length into account
(repeated passages, repeated lines, signs, word lengths). Two plain rules
reject fragments and texts that mostly repeat themselves; gradient-boosted
trees judge the others. The trees are fitted on labelled documents and can
only lower a text's score for more signs and more repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratum.llm.boosting import Trees, fit_trees
from stratum.llm.tables import filter_texts, id_and_text, label_counts, labelled_sample
from stratum.llm.words import BYTE_CODES, SPACED, bounded_rows, find_words, mix, row_bounds, sequence_hashes, text_bytes, window_hashes

REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
MOST_LABELLED = 10_000  # documents of each label that the trees are fitted on
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees see, and whether more of it may only lower (-1) the score.
FEATURES = {"words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
            "distinct_words": 1, "same_as_before": -1, "digits": 0}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[list(b"0123456789")] = True


def _per_row(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of marks[bounds[r]:bounds[r+1]] are set."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def describe(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Of every text the counts of ``COUNTS`` and the features of ``FEATURES``, as two tables."""
    data, offsets = text_bytes(column)
    n = len(column)
    words = find_words(data, offsets, SPACED, lower=False)
    bounds = row_bounds(words, n)
    n_words = np.diff(bounds)
    own = mix(words.row.astype(np.uint64))  # equal words of two rows must not count as repeated

    letter = SPACED[data] & ((data & 0xC0) != 0x80)  # one byte of each character
    word_chars, symbols, digits = (_per_row(m, offsets) for m in (letter, _SYMBOL[data], _DIGIT[data]))

    newline = np.zeros(len(data) + 1, bool)
    newline[np.flatnonzero(data == 0x0A) + 1] = newline[offsets] = True
    start = np.flatnonzero(newline[:-1])
    end = np.concatenate([start[1:], [len(data)]])[:len(start)]
    end = end - (data[end - 1] == 0x0A) if len(end) else end
    full = np.diff(np.searchsorted(words.start, np.stack([start, end]), "left"), axis=0)[0] > 0
    start, end = start[full], end[full]
    line_row = np.searchsorted(offsets, start, "right") - 1
    lines = sequence_hashes(data, start, end, BYTE_CODES) ^ mix(line_row.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]
    n_lines, distinct_lines = np.bincount(line_row, minlength=n), np.bincount(line_row[first], minlength=n)

    windows = window_hashes(words.hash, REPEAT_WORDS) ^ own[:max(0, len(own) - REPEAT_WORDS + 1)]
    inside = np.flatnonzero(words.row[:len(windows)] == words.row[REPEAT_WORDS - 1:]) if len(windows) else np.zeros(0, int)
    order = inside[np.argsort(windows[inside], kind="stable")]
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.concatenate([order[1:][same], order[:-1][same]])
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + REPEAT_WORDS, -1)
    repeated = _per_row(np.cumsum(cover[:-1]) > 0, bounds)

    distinct = np.bincount(words.row[np.unique(words.hash ^ own, return_index=True)[1]], minlength=n)
    again = np.concatenate([[False], (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])]) if len(own) else own
    counts = np.stack([n_words, word_chars, symbols, n_lines - distinct_lines, repeated], 1)
    w, c = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    features = np.stack([n_words, word_chars / w, symbols / w, (n_lines - distinct_lines) / np.maximum(n_lines, 1),
                         repeated / w, distinct / w**0.8, _per_row(again, bounds) / w, digits / c], 1)
    return counts, features


def base_failed(counts: np.ndarray) -> np.ndarray:
    n_words, repeated = counts[:, 0], counts[:, 4]
    return (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n_words)


def fit_quality(docs: DataFrame, labels: DataFrame) -> Trees:
    """Fit the trees on ``labels`` (doc_id, quality 0 or 1), at most ``MOST_LABELLED`` documents of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in bounded_rows(b)):
            features = describe(part.column("text"))[1]
            yield pa.record_batch([part.column("doc_id"), part.column("label"), pa.array(features.tolist(), pa.list_(pa.float64()))],
                                  ["doc_id", "label", "features"])

    sample = labelled_sample(docs, labels.where("quality in (0, 1)"), "quality", MOST_LABELLED)
    rows = sample.mapInArrow(run, "doc_id long, label int, features array<double>").dropDuplicates(["doc_id"]).toArrow()
    rows = rows.sort_by("doc_id")  # the same trees whatever order the rows arrive in
    x = np.array(rows.column("features").to_pylist()).reshape(-1, len(FEATURES))
    y = rows.column("label").to_numpy().astype(float)
    return fit_trees(x, y, list(FEATURES.values())).with_odds(y, label_counts(labels, "quality"))


def _judge(trees: Trees, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts, features = describe(column)
    score = trees.score(features)
    return counts, score, ~base_failed(counts) & (score >= 0.5)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, the counts, base_failed, score and kept.

    Words are runs of characters other than ASCII white space. A null or empty
    text has no words, fails the base rules and is not kept. Rows may repeat;
    other columns are ignored. Without usable labels the base rules decide.
    """
    trees = fit_quality(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in bounded_rows(b)):
            counts, score, kept = _judge(trees, part.column("text"))
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, counts.T), pa.array(base_failed(counts)),
                                   pa.array(score), pa.array(kept)], ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"
    return id_and_text(docs).mapInArrow(run, schema)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    trees = fit_quality(docs, labels)
    return filter_texts(docs, lambda column: _judge(trees, column)[2])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep, with the counts behind the decision."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
