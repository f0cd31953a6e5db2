"""Toxicity scores from two character models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models: the probability of a character after the ones before it in its word.
An expression that a class has seen rarely or never falls back on counts that both classes
share, gathered from all documents: in how many different places a shorter expression
occurs.  There the two models agree, so only what one class uses more often moves the score.

A text's score compares the two log-likelihoods of the whole text, averaged over its words.  A
logistic curve fitted on labelled texts, each scored without its own counts, turns this into
a probability.

Every expression has counts of its own, under a 64-bit hash.  Where no labelled text has
the characters before the last one, both models agree whatever follows.  So the model that
tasks receive holds what labelled texts contain and the shared counts next to it.  Their number is
bounded, and so is the model; the shared counts in it still come from all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import cut_lineage

# Characters of an expression: four of context and the one that follows.
ORDER = 5
DISCOUNT = 0.75
# Labelled texts of each class that class counts are learned from, and that the logistic curve is
# fitted on, at most.
LABEL_ROWS = 20_000
CURVE_ROWS = 2_000

_WORD = re.compile(r"[^\W\d_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Words looked at in one go, which bounds memory for very long texts.
_SLICE_WORDS = 1 << 17


def word_counts(text: str | None) -> tuple[list[str], np.ndarray]:
    """The different lower-cased words of a text, and how often each occurs."""
    counts = Counter(_WORD.findall((text or "").lower()))
    return list(counts), np.fromiter(counts.values(), np.float64, len(counts))


def expressions(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The expressions of all words, and the number of the word that each belongs to.

    Row 0 has the hash of the expression, row 1 that of its context (all but the last
    character), row 2 that of the shorter expression (all but the first) and row 3 that
    one's context.  Every word gets a mark at its start and end.
    """
    joined = "".join(f"^{word}$" for word in words)
    letters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.fromiter((len(word) + 2 for word in words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    def hashed(first: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the characters from ``first`` places before each, back to the longest and the next shorter reach."""
        total = shorter = np.full(len(letters), _MIX)
        for back in range(first, ORDER):
            shorter = total
            mixed = (total ^ np.roll(letters, back)) * _MIX
            mixed ^= mixed >> np.uint64(32)
            total = np.where(place >= back, mixed, total)
        return total.view(np.int64), shorter.view(np.int64)

    (whole, shorter), (context, short_context) = hashed(0), hashed(1)
    rows = np.stack([whole, context, shorter, short_context])
    follows = place > 0
    return rows[:, follows], word[follows]


@dataclass(frozen=True)
class Counts:
    """Rows of counts by hash; a hash that isn't there has zeros."""

    keys: np.ndarray  # in order
    rows: np.ndarray  # one column per key, and a last one of zeros

    @classmethod
    def summed(cls, hashes: np.ndarray, *weights: np.ndarray) -> Counts:
        keys, at = np.unique(hashes, return_inverse=True)
        return cls(keys, np.stack([np.bincount(at, w, len(keys) + 1) for w in weights]).astype(np.float32))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, hashes)
        there = np.append(self.keys, 0)[at] == hashes
        return self.rows[:, np.where(there, at, len(self.keys))]


@dataclass(frozen=True)
class ToxicityModel:
    """Counts by hash; of two rows for the classes, the first is ordinary, the second toxic."""

    seen: Counts  # occurrences of an expression in each class
    context: Counts  # occurrences of a context in each class, then different expressions with it
    places: Counts  # different expressions that end in a shorter one
    place_context: Counts  # the same, summed over a shorter context
    slope: float = 1.0
    offset: float = 0.0

    def word_ratios(
        self, words: list[str], own_class: int | None = None, own_counts: np.ndarray | None = None
    ) -> np.ndarray:
        """log P(word | toxic) - log P(word | ordinary) of each word.

        ``own_class`` leaves out what the words themselves, each ``own_counts`` times, gave to
        the counts of that class.
        """
        parts = [np.empty(0)]
        for at in range(0, len(words), _SLICE_WORDS):
            part = words[at : at + _SLICE_WORDS]
            found, word = expressions(part)
            own = None if own_class is None else own_counts[at + word]
            parts.append(np.bincount(word, self._ratios(found, own_class, own), len(part)))
        return np.concatenate(parts)

    def _ratios(self, found: np.ndarray, own_class: int | None, own_counts: np.ndarray | None) -> np.ndarray:
        contexts = self.context.of(found[1])
        learned = contexts[:2].any(axis=0)
        whole, context, shorter, short_context = found[:, learned]
        contexts, occurrences = contexts[:, learned], self.seen.of(whole)
        shared = (self.places.of(shorter)[0] + 0.05) / (self.place_context.of(short_context)[0] + 3.0)
        logs = []
        for kind in (0, 1):
            seen, total, kinds = occurrences[kind], contexts[kind], contexts[2 + kind]
            if kind == own_class:
                seen, total, kinds = _without_own(whole, context, own_counts[learned], seen, total, kinds)
            known = total > 0
            total = np.maximum(total, 1)
            own = np.maximum(seen - DISCOUNT, 0) / total + DISCOUNT * np.clip(kinds, 1, total) / total * shared
            logs.append(np.log(np.where(known, own, shared)))
        ratios = np.zeros(len(learned))
        ratios[learned] = logs[1] - logs[0]
        return ratios

    def score(self, ratio: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * ratio + self.offset, -500, 500)))


def _without_own(whole, context, times, seen, total, kinds):
    """Counts less what these very expressions, each so many times, added to them."""
    _, first, at = np.unique(whole, return_index=True, return_inverse=True)
    _, at_context = np.unique(context, return_inverse=True)
    own, own_context = np.bincount(at, times), np.bincount(at_context, times)
    gone = np.bincount(at_context[first], (seen - own[at] <= 0)[first], len(own_context))
    return seen - own[at], total - own_context[at_context], np.maximum(kinds - gone[at_context], 0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column | None = None,
    curve_rows: int = CURVE_ROWS,
    label_rows: int = LABEL_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the model on ``docs`` and on ``labels`` (the id column and ``toxic``, 0 or 1).

    ``learn`` chooses the rows of ``labels`` to learn from; the others are never read.  Of these,
    ``label_rows`` of each class, chosen by a hash of their id, give class counts, and ``curve_rows``
    the logistic curve.  All documents give shared counts.  Null labels are
    ignored, and an id labelled both ways counts as toxic.  Without labelled texts of
    both classes every text scores 0.
    """
    if learn is not None:
        labels = labels.where(learn)
    labels = (
        labels.where("toxic is not null").groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    toxic, total = labels.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    labels = cut_lineage(_of_each_class(labels, label_rows))
    # At most label_rows of each class, so no text has to be shuffled to meet its label.
    grams = texts.join(F.broadcast(labels), "id", "left").select("text", "toxic").mapInArrow(
        _count_expressions, "whole long, context long, shorter long, short_context long, n0 long, n1 long"
    )
    totals = grams.groupBy("whole").agg(
        *[F.min(c).alias(c) for c in ("context", "shorter", "short_context")], F.sum("n0").alias("n0"), F.sum("n1").alias("n1")
    )
    totals = totals.persist()
    learned = totals.where("n0 + n1 > 0")
    whole, context, n0, n1 = _columns(learned.select("whole", "context", "n0", "n1"))
    beside = totals.join(learned.select("short_context").distinct(), "short_context", "left_semi")
    shorter, short_context, places = _columns(beside.groupBy("shorter", "short_context").count())
    totals.unpersist()
    counts = {
        "seen": Counts.summed(whole, n0, n1),
        "context": Counts.summed(context, n0, n1, n0 > 0, n1 > 0),
        "places": Counts.summed(shorter, places),
        "place_context": Counts.summed(short_context, places),
    }
    sample = _of_each_class(labels, curve_rows)
    slope, offset = _fit_curve(texts, sample, ToxicityModel(**counts), toxic, total)
    return ToxicityModel(**counts, slope=slope, offset=offset)


def _columns(rows: DataFrame) -> list[np.ndarray]:
    return [c.to_numpy().astype(np.int64) for c in rows.toArrow().columns]


def _count_expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all expressions in each batch of texts."""
    for batch in batches:
        words: dict[str, int] = {}
        used: list[np.ndarray] = []
        times, classes = [], []
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            own, counts = word_counts(text)
            times.append(counts)
            used.append(np.fromiter((words.setdefault(w, len(words)) for w in own), np.int64, len(own)))
            classes.append(np.full(len(own), 2 if toxic is None else toxic))
        if not words:
            continue
        every, times, word_class = np.concatenate(used), np.concatenate(times), np.concatenate(classes)
        known = list(words)
        weights = [np.bincount(every[word_class == kind], times[word_class == kind], len(known)) for kind in (0, 1)]
        for at in range(0, len(known), _SLICE_WORDS):
            found, word = expressions(known[at : at + _SLICE_WORDS])
            _, first, place = np.unique(found[0], return_index=True, return_inverse=True)
            counts = [np.bincount(place, n[at + word], len(first)).astype(np.int64) for n in weights]
            names = ["whole", "context", "shorter", "short_context", "n0", "n1"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*found[:, first], *counts)], names)


def _mean(ratios: np.ndarray, counts: np.ndarray) -> float:
    return float(ratios @ counts / counts.sum()) if len(counts) else 0.0


def _of_each_class(labels: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` labels of each class, chosen by a hash of their id."""
    chosen = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(rows) for kind in (0, 1)]
    return chosen[0].union(chosen[1])


def _fit_curve(
    texts: DataFrame, sample: DataFrame, model: ToxicityModel, toxic: int, total: int
) -> tuple[float, float]:
    """Slope and offset of the logistic curve from mean ratio to probability.

    ``toxic`` of all ``total`` labels are toxic; the bounded ``sample`` is weighted to match.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def ratio(text: pd.Series, toxic: pd.Series) -> pd.Series:
        means = []
        for (words, counts), kind in zip(map(word_counts, text), toxic):
            means.append(_mean(shared.value.word_ratios(words, kind, counts), counts))
        return pd.Series(means, dtype="float64")

    found = texts.join(F.broadcast(sample), "id").select(ratio("text", "toxic").alias("x"), "toxic").toPandas()
    shared.destroy()
    x, y = found["x"].to_numpy(), found["toxic"].to_numpy(np.float64)
    if len(np.unique(y)) < 2:
        return 0.0, -np.inf
    # Each class weighs as much as it has labels.
    weight = np.where(y == 1, toxic / y.sum(), (total - toxic) / (1 - y).sum())
    weight /= weight.mean()
    scale = x.std() or 1.0
    features = np.stack([np.ones_like(x), (x - x.mean()) / scale], axis=1)
    w = np.zeros(2)
    for _ in range(50):  # Newton's method; the small ridge keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (weight * (p - y)) + 0.1 * w
        hessian = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    slope = w[1] / scale
    return float(slope), float(w[0] - slope * x.mean())


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """The probability that a text is toxic, from its whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # Each distinct word of the batch is rated once.
        words: dict[str, int] = {}
        used = []
        for text in texts.to_pylist():
            own, counts = word_counts(text)
            used.append((np.fromiter((words.setdefault(w, len(words)) for w in own), np.int64, len(own)), counts))
        ratios = shared.value.word_ratios(list(words))
        means = np.array([_mean(ratios[own], counts) for own, counts in used])
        return pa.array(shared.value.score(means), pa.float64())

    return score(F.col(text_col))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, **fit) -> DataFrame:
    """The documents whose score stays below ``threshold``, with all their columns."""
    model = fit_toxicity(docs, labels, **fit)
    text_col = fit.get("text_col", "text")
    return docs.where(toxicity_score(docs, model, text_col) < threshold)
