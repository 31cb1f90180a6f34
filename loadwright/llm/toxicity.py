"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled texts: whole words and word beginnings
(stems, for inflected languages) that occur mostly in toxic texts, each with its
log-odds as weight. Texts are folded first, so that look-alike letters and digits
used as letters do not hide a term. An Aho-Corasick automaton finds the terms in
one pass over a text. A two-word phrase in which a term is harmless is an
exception: the term does not count there. The summed weight, normalised by the
text's length, becomes a probability by a logistic curve.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.storage import in_portions, stored

#: Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
}
STEM_LENGTHS = (4, 5, 6)
#: Texts handled at a time while terms are counted, and the bytes at which such a portion ends
#: early.
TEXTS_AT_A_TIME, BYTES_AT_A_TIME = 256, 1 << 19
#: The same while texts are scored.
SCORED_AT_A_TIME, SCORED_BYTES_AT_A_TIME = 2048, 1 << 23
#: Texts with this score or a higher one count as toxic.
TOXIC_FROM = 0.3


class _Folding(dict):
    """Character table for ``str.translate``, filled as characters occur."""

    def __missing__(self, code: int) -> str:
        """Full-width and accented forms lose their decoration, letters become
        lower-case, and what is neither letter nor digit becomes a blank."""
        char = unicodedata.normalize("NFKD", chr(code))[:1].lower()[:1]
        char = SUBSTITUTES.get(char, LOOK_ALIKES.get(char, char))
        kind = unicodedata.category(chr(code))
        self[code] = "" if kind in ("Mn", "Cf") else char if char.isalnum() else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Words of a text in folded letters, each with a blank before and after."""
    return f" {' '.join((text or '').translate(_FOLDING).split())} "


def _terms(text: str | None) -> set[str]:
    """Words and stems, as they would stand in the lexicon."""
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) >= n}


def term_rows(batches: Iterator[pa.RecordBatch], find: Callable[[str | None], set[str]]) -> Iterator[pa.RecordBatch]:
    """A row for each term that ``find`` gives for a text, with the text's label. Few texts are
    taken at a time, because their terms are much larger than they are."""
    for batch in in_portions(batches, "text", TEXTS_AT_A_TIME, BYTES_AT_A_TIME):
        rows = zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist())
        found = [(term, label) for text, label in rows for term in find(text)]
        terms, toxics = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(toxics, pa.int32())], ["term", "toxic"])


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by term, harmless ``exceptions`` as folded two-word phrases, and
    the intercept and slope of the logistic curve."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    intercept: float = 0.0
    slope: float = 1.0

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in self.weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton

    def loads(self, texts: list[str | None]) -> np.ndarray:
        """Weight of each text's terms, normalised by the root of its length."""
        automaton = self.matcher() if self.weights else None
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            folded = fold(text)
            by_word: dict[int, float] = {}  # a word's strongest term counts
            for end, term in automaton.iter(folded) if automaton else ():
                start = end - len(term) + 1
                if self.exceptions and not self.exceptions.isdisjoint(_phrases_at(folded, start)):
                    continue
                by_word[start] = max(by_word.get(start, 0.0), self.weights[term])
            out[i] = sum(by_word.values()) / np.sqrt(1 + folded.count(" "))
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * self.loads(texts), -30, 30)))


def _phrases_at(folded: str, start: int) -> tuple[str, ...]:
    """The two-word phrases around the word after the blank at ``start``."""
    end = folded.find(" ", start + 1)
    after = folded.find(" ", end + 1)
    before = folded.rfind(" ", 0, start)
    return (folded[before + 1 : end] if start else "", folded[start + 1 : after] if after > 0 else "")


def learn_toxicity(
    examples: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
    min_texts: int = 4,
    min_log_odds: float = 2.5,
) -> ToxicityModel:
    """Learn lexicon, exceptions and curve from ``examples`` (text, toxic 0 or 1).

    The caller passes at most about ``max_examples`` rows (see sample_labels).
    A term enters the lexicon when at least ``min_texts`` toxic texts have it and its
    log-odds reach ``min_log_odds``; the ``max_terms`` terms found in most toxic
    texts stay. Rows with a NULL label are ignored; without toxic or without clean
    examples every text gets the same low score.
    """
    examples = examples.where("toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, frozenset(), intercept=-5.0, slope=0.0)

    def log_odds(a, b):
        return F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (clean + 1))

    def counted(find) -> DataFrame:
        """How many toxic and clean examples have each term that ``find`` gives."""
        found = examples.mapInArrow(lambda batches: term_rows(batches, find), "term string, toxic int").groupBy("term")
        counts = found.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
        return counts.withColumn("weight", log_odds(F.col("a"), F.col("b")))

    kept = counted(_terms).where((F.col("a") >= min_texts) & (F.col("weight") >= min_log_odds))
    weights = {r["term"]: r["weight"] for r in kept.orderBy(F.desc("a"), "term").limit(max_terms).collect()}

    def phrases(text: str | None) -> set[str]:
        """Two-word phrases with a word that the lexicon has."""
        words = fold(text).split()
        listed = [f" {w} " in weights or any(f" {w[:n]}" in weights for n in STEM_LENGTHS) for w in words]
        return {f"{words[i]} {words[i + 1]}" for i in range(len(words) - 1) if listed[i] or listed[i + 1]}

    harmless = counted(phrases).where((F.col("b") >= min_texts) & (F.col("weight") <= 0))
    exceptions = {r["term"] for r in harmless.orderBy(F.desc("b"), "term").limit(max_terms).collect()}
    model = ToxicityModel(weights, frozenset(exceptions))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loads = np.round(np.minimum(model.loads(batch.column("text").to_pylist()), 10.0), 2)
            yield pa.RecordBatch.from_arrays([pa.array(loads), batch.column("toxic")], ["load", "toxic"])

    # at most 1001 different loads for each label
    bins = examples.mapInArrow(weigh, "load double, toxic int").groupBy("load", "toxic").count().collect()
    intercept, slope = _logistic(*(np.array([r[k] for r in bins], float) for k in ("load", "toxic", "count")))
    return ToxicityModel(weights, frozenset(exceptions), intercept, slope)


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a small ridge, by Newton's method."""
    design, beta = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (n * (y - p)) - 0.01 * beta
        hessian = design.T @ (design * (n * p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(max(beta[1], 0.0))


def sample_labels(labels: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """At most ``max_examples`` labelled ids, chosen by the hash of the id; a table of
    bounded size that can be broadcast to the texts."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    return stored(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples), "toxicity-labels")


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> ToxicityModel:
    """Learn from the texts of a bounded sample of labelled documents."""
    chosen = F.broadcast(sample_labels(labels, max_examples))
    examples = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "toxicity-examples")
    return learn_toxicity(examples, max_examples=max_examples)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text: doc_id and ``score`` (0 to 1). One row for each input row; NULL
    and empty texts get the curve's lowest score. Other columns are ignored."""
    schema = docs.select("doc_id").withColumn("score", F.lit(0.0)).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "text", SCORED_AT_A_TIME, SCORED_BYTES_AT_A_TIME):
            scores = pa.array(shared.value.scores(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def reject_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "text", SCORED_AT_A_TIME, SCORED_BYTES_AT_A_TIME):
            yield batch.filter(pa.array(shared.value.scores(batch.column("text").to_pylist()) < threshold))

    return docs.mapInArrow(keep, docs.schema)
