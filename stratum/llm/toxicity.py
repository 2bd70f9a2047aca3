"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon holds words and word stems that labelled toxic documents use and
others do not. A text's words are matched by Levenshtein automata that run on the
lexicon's trie for all terms at once, so a term with one wrong, missing or extra
letter is found as well, inflected or not. Each find is weighed by the text around it: what stands
between quotation marks is reported speech and counts apart. Boosted trees
turn the finds into a score that can only rise with more abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stratum.llm.boosting import Trees, fit_trees
from stratum.llm.tables import filter_texts, held_out, id_and_text, label_counts, labelled_sample
from stratum.llm.words import bounded_rows

MOST_LABELLED = 5_000  # documents of each label that lexicon and trees are learned from
MOST_TERMS = 1_000
LEAST_EVIDENCE = 20.0  # of a term, as a log-likelihood ratio
TOXIC_FROM = 0.3
STEMS = range(4, 9)  # letters
COMMON = 0.03  # share of the toxic documents that have a term
LEAST_GAIN = 0.002  # share of the toxic documents that a term has to add
FUZZY_FROM = 5  # shorter terms have too many harmless neighbours
WINDOW = 120  # characters on either side in which quotation marks count
WORD = re.compile(r"[^\W_]+")
OPENING, CLOSING = "\"“„«‹", "\"”“»›"
PART = 1 << 20
CACHED_WORDS = 200_000


class Term(NamedTuple):
    text: str
    stem: bool  # any ending may follow
    weight: float
    fuzzy: bool


class Matcher(dict):
    """Maps a lower-case word to (number of its term, whether it is misspelt), or None.

    States are sets of (trie node, errors so far), made when first reached, so
    matching a word takes one step a letter and most words end after a few.
    After a misspelt stem any ending may follow if the stem's last letter is right;
    otherwise every word that begins like the stem would match. ``ENDING`` stands for such an ending.
    """

    ENDING = 2

    def __init__(self, terms: Sequence[Term]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.fuzzy_below: set[int] = set()  # nodes on the way to a term that may be misspelt
        self.stems = {k for k, t in enumerate(terms) if t.stem}
        self.fuzzy = {k for k, t in enumerate(terms) if t.fuzzy}
        self.fuzzy_stems = self.stems & self.fuzzy
        for k, term in enumerate(terms):
            node = 0
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
                if term.fuzzy:
                    self.fuzzy_below.add(node)
            self.ends.setdefault(node, k)
        self.letters = {c for node in self.children for c in node}
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.results: list[tuple[int, bool] | None] = []
        self.start = self._state({(0, 0)})

    def _state(self, members: set[tuple[int, int]]) -> int:
        # An expected letter that the word lacks; the first letter has to be right.
        members |= {(child, 1) for node, errors in members if node and not errors
                    for child in self.children[node].values() if child in self.fuzzy_below}
        key = frozenset(members)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            found = [(errors, self.ends[node]) for node, errors in key if node in self.ends]
            found = [(e, k) for e, k in found if not e or k in self.fuzzy]
            self.results.append((min(found)[1], min(found)[0] > 0) if found else None)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after: set[tuple[int, int]] = set()
        for node, errors in self.members[state]:
            if errors == self.ENDING:
                after.add((node, errors))
                continue
            if (child := self.children[node].get(letter)) is not None:
                after.add((child, errors))
                if errors and self.ends.get(child) in self.fuzzy_stems:
                    after.add((child, self.ENDING))
            if node and not errors:  # another letter, or one too many
                after |= {(x, 1) for x in (node, *self.children[node].values()) if x in self.fuzzy_below}
            if self.ends.get(node) in self.stems and not errors:
                after.add((node, 0))
        return self._state(after)

    def __missing__(self, word: str) -> tuple[int, bool] | None:
        state = self.start
        for letter in word:
            letter = letter if letter in self.letters else ""
            following = self.steps[state].get(letter)
            if following is None:
                following = self.steps[state][letter] = self._step(state, letter)
            state = following
            if not self.members[state]:
                break
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = self.results[state]
        return self.results[state]


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks open before and close after text[start:end], within the window."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    opened = max(before.rfind(c) for c in OPENING)
    if opened < 0 or not any(c in after for c in CLOSING):
        return False
    mark = before[opened]
    return before.count('"') % 2 == 1 if mark == '"' else not any(c in before[opened + 1:] for c in CLOSING)


def find_terms(text: str | None, matcher: Matcher) -> Counter:
    """How often each (term, misspelt, quoted) occurs in a whole text."""
    found: Counter = Counter()
    text, at = (text or "").lower(), 0
    while at < len(text):
        end = at + PART
        while end < len(text) and text[end].isalnum():
            end += 1
        part = text[at:end]
        for word in {w for w in set(WORD.findall(part)) if matcher[w]}:
            for m in re.finditer(rf"(?<![^\W_]){word}(?![^\W_])", part):
                found[*matcher[word], _quoted(text, at + m.start(), at + m.end())] += 1
        at = end
    return found


def _features(found: Counter, terms: Sequence[Term]) -> list[float]:
    """Abuse, distinct terms of it, their largest weight, and quoted terms."""
    direct = {k: n for (k, _, quoted), n in found.items() if not quoted}
    return [float(sum(direct.values())), float(len(direct)), max((terms[k].weight for k in direct), default=0.0),
            float(sum(n for (_, _, quoted), n in found.items() if quoted))]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word and stem (with a star) occurs."""
    for part in (p for b in batches for p in bounded_rows(b)):
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
            words = {w for w in WORD.findall((text or "").lower()) if len(w) <= 40}
            counts[label].update(words)
            counts[label].update({w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
        names = list(counts[0].keys() | counts[1].keys())
        yield pa.record_batch([pa.array(names, pa.string()), pa.array([counts[1][t] for t in names], pa.int64()),
                               pa.array([counts[0][t] for t in names], pa.int64())], ["term", "toxic", "other"])


def learn_terms(sample: DataFrame) -> list[Term]:
    """Words and stems typical of toxic texts, most typical first; of overlapping ones the first."""
    n = {r.label: r["count"] for r in sample.select("doc_id", "label").groupBy("label").count().collect()}
    share = n.get(1, 0) / max(1, n.get(0, 0) + n.get(1, 0))
    if not 0 < share < 1:
        return []
    counts = (sample.mapInArrow(_term_counts, "term string, toxic long, other long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    t, o = F.col("toxic"), F.col("other")
    evidence = 2 * (t * F.log(t / ((t + o) * share)) + F.when(o > 0, o * F.log(o / ((t + o) * (1 - share)))).otherwise(0))
    found = (counts.where((t > 0) & (t * n[0] >= 5 * o * n[1])).where(evidence >= LEAST_EVIDENCE)
             .orderBy(evidence.desc(), F.col("term").endswith("*"), F.length("term").desc(), "term").limit(4 * MOST_TERMS).collect())
    terms: list[Term] = []
    for r in found:
        text, stem = r.term.rstrip("*"), r.term.endswith("*")
        covered = any((text.startswith(x.text) and x.stem) or (stem and x.text.startswith(text)) for x in terms)
        if not covered and len(terms) < MOST_TERMS:
            weight = math.log((r.toxic + 0.5) / (n[1] + 1)) - math.log((r.other + 0.5) / (n[0] + 1))
            terms.append(Term(text, stem, weight, len(text) >= FUZZY_FROM))
    return terms


class Model(NamedTuple):
    terms: list[Term]
    trees: Trees

    def scores(self, column: pa.Array) -> np.ndarray:
        matcher = _matcher(tuple(self.terms))
        rows = [_features(find_terms(t.as_py(), matcher), self.terms) for t in column]
        return self.trees.score(np.array(rows).reshape(-1, 4))


_matchers: dict[tuple[Term, ...], Matcher] = {}


def _matcher(terms: tuple[Term, ...]) -> Matcher:
    if terms not in _matchers:
        _matchers.clear()
        _matchers[terms] = Matcher(terms)
    return _matchers[terms]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn lexicon and trees from ``labels`` (doc_id, toxic 0 or 1), at most ``MOST_LABELLED`` documents of each."""
    sample = labelled_sample(docs, labels.where("toxic in (0, 1)"), "toxic", MOST_LABELLED)
    terms = learn_terms(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(tuple(terms))
        for part in (p for b in batches for p in bounded_rows(b)):
            found = [[[*map(int, key), n] for key, n in find_terms(t.as_py(), matcher).items()] for t in part.column("text")]
            yield pa.record_batch([part.column("doc_id"), part.column("label").cast(pa.int32()),
                                   pa.array(found, pa.list_(pa.list_(pa.int64())))], ["doc_id", "label", "found"])

    rows = (sample.mapInArrow(run, "doc_id long, label int, found array<array<long>>")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    y = np.array([float(r.label) for r in rows])
    counts = label_counts(labels, "toxic")
    use = _needed(rows, y, len(terms), counts)
    # Terms whose misspellings are words of harmless texts have to be spelt right.
    harmless = Counter(k for r in rows if r.label == 0 for k in {f[0] for f in r.found if f[1]})
    terms = [t._replace(fuzzy=t.fuzzy and harmless[k] <= 0.001 * len(rows)) for k, t in enumerate(terms)]
    x = [_features(Counter({(k, bool(m), bool(q)): n for k, m, q, n in r.found if k in use and (not m or terms[k].fuzzy)}), terms)
         for r in rows]
    trees = fit_trees(np.array(x).reshape(-1, 4), y, [1, 1, 1, 0], n_trees=30, depth=2)
    return Model([terms[k] for k in use], trees.with_odds(y, counts))


def _needed(rows: Sequence[Row], y: np.ndarray, n_terms: int, counts: tuple[int, int]) -> list[int]:
    """The terms to keep: common ones that harmless texts do not use, then one after the other
    the term that adds most toxic texts less harmless ones. Others only occur beside better
    terms, such as the rare words of a text that has many copies."""
    holds = np.zeros((len(rows), n_terms), bool)
    for i, r in enumerate(rows):
        holds[i, [k for k, misspelt, _, _ in r.found if not misspelt]] = True
    toxic = y == 1
    if not n_terms or toxic.all() or not toxic.any():
        return []
    cost = counts[0] / max(1, counts[1]) * toxic.sum() / max(1, (~toxic).sum())
    worth = np.where(toxic, 1.0, -cost)
    use = np.flatnonzero((holds[toxic].mean(0) >= COMMON) & (holds[~toxic].mean(0) <= 0.001)).tolist()
    worth[holds[:, use].any(1)] = 0
    while (gain := worth @ holds).max() >= max(2.0, LEAST_GAIN * toxic.sum()):
        use.append(int(gain.argmax()))
        worth[holds[:, use[-1]]] = 0
    return use


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score (0 to 1) and predicted (1 from ``TOXIC_FROM``).

    A null or empty text has the score of a text without any term. Rows may
    repeat; other columns are ignored. Without labels of both kinds every text
    gets the same score, the share of toxic ones.
    """
    model = fit_toxicity(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in bounded_rows(b)):
            score = model.scores(part.column("text"))
            yield pa.record_batch([part.column("doc_id"), pa.array(score), pa.array((score >= TOXIC_FROM).astype(np.int32))],
                                  ["doc_id", "score", "predicted"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns."""
    model = fit_toxicity(docs, labels)
    return filter_texts(docs, lambda column: model.scores(column) < TOXIC_FROM)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned without the held-out quarter so that it can be measured there."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
