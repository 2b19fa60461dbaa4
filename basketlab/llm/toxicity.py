"""Toxic passages: the runs of words that score highest, with calibrated significance.

Every word gets the log-odds of standing in a toxic rather than a clean text.
The odds come from labelled texts, with Dirichlet priors that pass from coarse to
fine: the rate of a word's first five bytes is the prior of its first seven,
and that one the prior of the whole word. So unseen forms of a known stem still
count, and rare words stay near their stem.

A linear scan finds all maximal segments of a text, the runs of words whose
summed score no extension or part of them beats. Scores of clean texts have a
negative mean, so the best segment of a clean text of n words follows an extreme-value
distribution; it turns a segment's sum into the chance of finding one as
good in a clean text of that length. A logistic curve, fitted to the labelled
texts, turns the best segment's significance and that of all significant ones
together into the text's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.logistic import fit_logistic, sigmoid
from basketlab.llm.tables import any_columns, saved
from basketlab.llm.textbatch import ALNUM, Slice, Words, map_texts, mix, prefixes, words_of

BITS = 18
STEMS = (5, 7)
TRAINING_ROWS = 20_000
PRIOR = 4.0
DRIFT = 1.0
MOST_LOG_ODDS = 8.0


def _cells(words: Words) -> list[np.ndarray]:
    """A table cell for each word at each level: its stems, then the word itself."""
    levels = [prefixes(words, n) for n in STEMS] + [words.hashes]
    return [(mix(h + np.uint64(k + 1)) >> np.uint64(64 - BITS)).astype(np.int64) + (k << BITS) for k, h in enumerate(levels)]


def _count_slice(piece: Slice) -> dict[str, object]:
    """The cells of each text, every word once: a text that repeats itself is no more evidence."""
    words = words_of(piece, ALNUM)
    first, cells = words.first, _cells(words)
    return {"cells": pa.array([np.unique(np.concatenate([c[a:b] for c in cells])) for a, b in zip(first[:-1], first[1:])], pa.list_(pa.int64()))}


@dataclass(frozen=True)
class ToxicityModel:
    """``log_odds`` per cell and level, the extreme-value scale and size, and the final curve."""

    rates: np.ndarray
    strength: np.ndarray
    base: float
    decay: float = 1.0
    size: float = 1.0
    curve: tuple[float, ...] = (-3.0, 1.0, 0.0)

    def word_scores(self, words: Words) -> np.ndarray:
        rate = np.full(len(words.hashes), self.base)
        for cells in _cells(words):
            n = self.strength[cells]
            rate = (self.rates[cells] * n + PRIOR * rate) / (n + PRIOR)
        odds = np.log(rate / (1 - rate)) - np.log(self.base / (1 - self.base))
        return np.minimum(odds, MOST_LOG_ODDS) - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, sum) of all maximal scoring segments, from left to right, in linear time.

    Neighbouring words whose scores have the same sign always stay together, so the
    scan steps over such groups instead of words.
    """
    up = scores > 0
    if not up.any():
        return []
    edges = np.flatnonzero(np.diff(up)) + 1
    begins = np.concatenate([[0], edges])
    sums = np.add.reduceat(scores, begins).tolist()
    ends = np.concatenate([edges, [len(scores)]]).tolist()
    begins = begins.tolist()
    total, kept = 0.0, []  # of each candidate: start, end, running sum before it and after it
    # For each candidate the nearest earlier one whose sum before it is lower, so that no search repeats.
    lower: list[int] = []
    for start, end, value in zip(begins, ends, sums):
        before, total = total, total + value
        if value <= 0:
            continue
        left, top = before, total
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= left:
                j = lower[j]
            if j < 0 or kept[j][3] >= top:
                kept.append((start, end, left, top))
                lower.append(j)
                break
            start, left = kept[j][0], kept[j][2]
            del kept[j:], lower[j:]
    return [(s, e, b - a) for s, e, a, b in kept]


def _evidence(sums: np.ndarray, words: int, model: ToxicityModel) -> tuple[float, float]:
    """How surprising the best segment is, and all significant ones together, in a clean text."""
    if not len(sums):
        return 0.0, 0.0
    surprise = model.decay * sums - np.log(model.size * max(words, 1))
    best = float(surprise.max())
    # -log of the chance 1 - exp(-exp(-x)) that a clean text has such a segment
    return float(-np.log(-np.expm1(-np.exp(-min(best, 30.0))))), float(np.maximum(surprise, 0).sum())


def _score_slice(piece: Slice, model: ToxicityModel) -> dict[str, object]:
    words = words_of(piece, ALNUM)
    scores, first = model.word_scores(words), words.first
    best, together, passages = np.zeros(piece.rows), np.zeros(piece.rows), []
    for i in range(piece.rows):
        a, b = first[i], first[i + 1]
        found = maximal_segments(scores[a:b])
        sums = np.array([s[2] for s in found])
        best[i], together[i] = _evidence(sums, b - a, model)
        limit = np.log(model.size * max(b - a, 1)) / model.decay
        passages.append([{"first_word": s, "end_word": e, "sum": v} for s, e, v in found if v > limit])
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("sum", pa.float64())]))
    x = np.column_stack([np.ones(piece.rows), best, np.log1p(together)])
    return {"score": sigmoid(x @ np.array(model.curve)), "best": best, "together": together, "passages": pa.array(passages, kind)}


_RESULT = "score DOUBLE, best DOUBLE, together DOUBLE, passages ARRAY<STRUCT<first_word: BIGINT, end_word: BIGINT, `sum`: DOUBLE>>"


def _background(scores: np.ndarray) -> tuple[float, float]:
    """Scale and size of the extreme-value distribution for words drawn from clean texts.

    The scale is the positive root of mean(exp(scale * score)) = 1, found by halving.
    """
    if not (scores > 0).any() or scores.mean() >= 0:
        return 1.0, 1.0
    low, high = 0.0, 8.0
    for _ in range(60):
        middle = (low + high) / 2
        if np.exp(middle * scores).mean() < 1:
            low = middle
        else:
            high = middle
    return max(low, 0.05), float((scores > 0).mean())


def fit(training: DataFrame) -> ToxicityModel:
    """Learn from (text, label) rows; at most ``TRAINING_ROWS`` are meant to be given.

    Only counts per table cell and one line of figures per text reach the driver.
    Without labelled texts of both classes the model scores everything low.
    """
    counted = saved(map_texts(training, _count_slice, "cells ARRAY<BIGINT>"), "toxicity_cells")
    texts = {r["label"]: r["n"] for r in counted.groupBy("label").agg(F.count("*").alias("n")).collect()}
    cells = (len(STEMS) + 1) << BITS
    toxic, clean = np.zeros(cells), np.zeros(cells)
    counts = counted.select("label", F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")
    ).toArrow()
    at = counts["cell"].to_numpy()
    toxic[at] = counts["toxic"].to_numpy()
    clean[at] = counts["texts"].to_numpy() - toxic[at]
    if not texts.get(1) or not texts.get(0):
        return ToxicityModel(np.zeros(cells, np.float32), np.zeros(cells, np.float32), 0.5)
    base = texts[1] / (texts[0] + texts[1])
    seen = toxic + clean
    model = ToxicityModel((toxic / np.maximum(seen, 1)).astype(np.float32), seen.astype(np.float32), base)

    def clean_scores(piece: Slice) -> dict[str, object]:
        words = words_of(piece, ALNUM)
        scores = np.round(model.word_scores(words), 1)
        return {"scores": pa.array([scores[a:b] for a, b in zip(words.first[:-1], words.first[1:])], pa.list_(pa.float64()))}

    spread = map_texts(training.where("label = 0"), clean_scores, "scores ARRAY<DOUBLE>").select(F.explode("scores").alias("s")).groupBy("s").count().toPandas()
    sample = np.repeat(spread["s"].to_numpy(), np.maximum(1, spread["count"] * 1e5 / max(1, spread["count"].sum())).astype(int))
    decay, size = _background(sample) if len(sample) else (1.0, 1.0)
    model = ToxicityModel(model.rates, model.strength, base, decay, size)
    rows = score_texts(training, model).select("label", "best", "together").toPandas()
    x = np.column_stack([np.ones(len(rows)), rows["best"], np.log1p(rows["together"])])
    return ToxicityModel(model.rates, model.strength, base, decay, size, tuple(fit_logistic(x, rows["label"].to_numpy())))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by its ``score`` (0 to 1), the figures behind it and its toxic passages.

    Passages are given in words from 0, end exclusive. NULL and empty texts get
    the score of a text without any toxic word. Other columns are passed on.
    """
    return map_texts(docs.drop("score", "best", "together", "passages"), lambda piece: _score_slice(piece, model), _RESULT)


@any_columns
def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, with all their columns.

    Each row is judged by its own text; rows with NULL or empty texts stay.
    """
    work = lambda piece: {"_toxic": _score_slice(piece, model)["score"] >= threshold}
    return map_texts(docs, work, "_toxic BOOLEAN", keep_text=True).where("not _toxic").select(docs.columns)
