"""Language identification by the nearest of several centroids per language.

A text is a vector of the 1- to 3-grams of its letters' UTF-8 bytes, hashed to a
fixed number of dimensions, damped, weighted by inverse document frequency and
scaled to length 1. Each language has a few centroids, found by clustering its
labelled texts, so it may have several styles. A rare script or style whose texts other
languages would claim gets centroids of its own. The closest centroid by cosine decides; a text that is far from all of them is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.tables import held_out, id_and_text, labelled_sample
from stratum.llm.words import ALPHANUMERIC, bounded_rows, text_bytes

SIZE = 2048
MOST_LABELLED = 1500  # documents of each language that the centroids are learned from
CENTROIDS = 3
LEAST_SHARE = 0.15  # of a language's texts, for a centroid that need not be far from other languages
FURTHER = 0.9  # most that texts of a rarer style may be like another language, as a share of their likeness to each other
REJECT_BELOW = 0.2  # cosine
UNKNOWN = "und"
ROWS = 1000

_LETTER = ALPHANUMERIC.copy()
_LETTER[0x30:0x3A] = False
_CODE = np.where(_LETTER, np.arange(256), 0x20).astype(np.uint32)
_CODE[0x41:0x5B] += 0x20


def gram_counts(column: pa.Array) -> np.ndarray:
    """A row of ``SIZE`` hashed n-gram counts for each text."""
    data, offsets = text_bytes(column)
    codes = _CODE[data]
    row = np.repeat(np.arange(len(column), dtype=np.int64) * SIZE, np.diff(offsets))
    total = np.zeros(len(column) * SIZE, np.int64)
    grams = np.zeros(len(data), np.uint32)
    for n in range(1, 4):
        grams = (grams * np.uint32(257) + codes)[:len(data) - n + 1] if n == 1 else grams[:-1] * np.uint32(257) + codes[n - 1:]
        if not len(grams):
            break
        slot = (grams * np.uint32(2654435769)) >> np.uint32(32 - SIZE.bit_length() + 1)
        start = row[:len(grams)]
        whole = start == row[n - 1:]  # not across two texts
        whole &= grams != sum(0x20 * 257**k for k in range(n))  # nor white space alone
        total += np.bincount((start + slot)[whole], minlength=len(total))
    return total.reshape(-1, SIZE)


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


class Centroids(NamedTuple):
    languages: list[str]  # of each centroid
    weights: np.ndarray  # inverse document frequencies
    centers: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _scaled(np.log1p(counts) * self.weights)

    def nearest(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language and the cosine of each text's nearest centroid."""
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        close = self.vectors(gram_counts(column)) @ self.centers.T
        best = close.argmax(1)
        return [self.languages[k] for k in best], np.clip(close[np.arange(len(best)), best], 0, 1)


def _cluster(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Centers of ``x`` by cosine, and the number of each text's center. They start from texts at
    different distances from the mean."""
    by_distance = np.argsort(x @ x.mean(0), kind="stable")
    centers = x[by_distance[np.linspace(0, len(x) - 1, 2 * k + 1).astype(int)[1::2]]]
    for _ in range(10):
        own = (x @ centers.T).argmax(1)
        centers = _scaled(np.stack([x[own == j].mean(0) if (own == j).any() else centers[j] for j in range(len(centers))]))
    return centers, (x @ centers.T).argmax(1)


def _main_styles(x: np.ndarray) -> np.ndarray:
    """Centers with a large share of a language's texts."""
    centers, own = _cluster(x, CENTROIDS)
    return centers[np.bincount(own, minlength=len(centers)) >= LEAST_SHARE * len(x)]


def _rare_styles(x: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Centers of those groups of ``x`` whose texts are clearly more like each other than like any of ``others``.
    Odd texts and those with a wrong label are not."""
    centers, own = _cluster(x, CENTROIDS)
    keep = []
    for j in range(len(centers)):
        texts = x[own == j]
        rest = _scaled(texts.sum(0) - texts)  # each text is compared with the others of its group
        keep.append(len(texts) > 1 and (texts @ others.T).max(1).mean() <= FURTHER * (texts * rest).sum(1).mean())
    return centers[np.array(keep, bool)]


def _centers(x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """The centers of each language: of its main styles, then of rarer ones until no more are found
    among the texts that are closest to another language."""
    centers = {lang: _main_styles(x[labels == lang]) for lang in sorted(set(labels))}
    while len(centers) > 1:
        close = np.stack([(x @ c.T).max(1, initial=-1) for c in centers.values()], 1)
        wrong = np.array(list(centers), object)[close.argmax(1)] != labels
        found = {lang: _rare_styles(x[wrong & (labels == lang)], np.vstack([c for other, c in centers.items() if other != lang]))
                 for lang in set(labels[wrong])}
        if not any(map(len, found.values())):
            break
        centers |= {lang: np.vstack([centers[lang], c]) for lang, c in found.items()}
    return centers


def fit_languages(docs: DataFrame, labels: DataFrame) -> Centroids:
    """Learn from ``labels`` (doc_id, lang), at most ``MOST_LABELLED`` documents of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in bounded_rows(b, rows=ROWS)):
            counts = np.minimum(gram_counts(part.column("text")), 65535).astype(np.uint16)
            yield pa.record_batch([part.column("doc_id"), part.column("label"), pa.array([c.tobytes() for c in counts], pa.binary())],
                                  ["doc_id", "label", "counts"])

    rows = (labelled_sample(docs, labels, "lang", MOST_LABELLED)
            .mapInArrow(run, "doc_id long, label string, counts binary").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id"))
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.uint16).reshape(-1, SIZE).astype(np.float32)
    used = counts.any(1)
    counts, labels_ = counts[used], np.array(rows.column("label").to_pylist(), object)[used]
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    model = Centroids([], weights, np.zeros((0, SIZE)))
    x = model.vectors(counts)
    centers = _centers(x, labels_)
    return Centroids([lang for lang, c in centers.items() for _ in c], weights, np.vstack([model.centers, *centers.values()]))


def identify_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred, score (cosine, 0 to 1) and rejected.

    A null text and one without a letter are ``und`` with score 0. Any other text
    gets the language of its nearest centroid; ``rejected`` marks those further away
    than any text of a known language should be. Rows may repeat; other columns are
    ignored. Without labels every text is ``und``.
    """
    model = fit_languages(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in bounded_rows(b, rows=ROWS)):
            languages, scores = model.nearest(part.column("text"))
            letters = np.array(part.column("has_letter").to_pylist(), bool)
            scores = np.where(letters, scores, 0.0)
            yield pa.record_batch([part.column("doc_id"), pa.array([x if ok else UNKNOWN for x, ok in zip(languages, letters)], pa.string()),
                                   pa.array(scores), pa.array(scores < REJECT_BELOW)], ["doc_id", "lang_pred", "score", "rejected"])

    texts = id_and_text(docs).withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned without the held-out quarter so that they can be checked there."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify_languages(docs, docs.where(~held_out(F.col("doc_id"))).select("doc_id", "lang"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
