"""Text quality from a linear model over n-grams scaled by naive Bayes.

A text is the set of its n-grams: runs of three bytes, which show its letters,
signs and case, and runs of three word shapes, which show lists, tables and
repetition whatever the words are. Each n-gram is scaled by the log of how much
more often good texts have it than bad ones. On these features a linear model
with hinge loss is fitted by dual coordinate descent, one labelled text at a
time. A logistic curve turns its margin into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlab.llm.logistic import fit_logistic, sigmoid
from basketlab.llm.textbatch import SPACED, Slice, map_texts, mix, words_of

BITS = 14
TRAINING_ROWS = 8000
SLICE_ROWS = 128
_FEATURES = 2 << BITS
# A character's kind: letter in lower case, capital, digit, other sign, non-ASCII.
_KINDS = bytes(4 if b > 127 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 for b in range(256))


def _present(piece: Slice) -> np.ndarray:
    """A table of texts by n-grams that says which text has which."""
    rows, data = piece.rows, piece.data
    have = np.zeros(rows * _FEATURES, np.bool_)
    if len(data) > 2:
        code = data.astype(np.uint32)
        grams = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA77) + code[2:] * np.uint32(0xC2B2AE3D)
        grams ^= grams >> np.uint32(15)
        grams *= np.uint32(0x2C1B3C6D)
        at = (grams >> np.uint32(32 - BITS)).astype(np.int64)
        lengths = np.maximum(np.diff(piece.offsets) - 2, 0)
        inside = np.ones(len(at), bool)
        for border in (piece.offsets[1:-1] - 1, piece.offsets[1:-1] - 2):  # n-grams across two texts
            inside[border[(border >= 0) & (border < len(at))]] = False
        row = np.searchsorted(piece.offsets, np.arange(len(at)), side="right") - 1 if (lengths == 0).any() else None
        if row is None:
            at[inside] += np.repeat(np.arange(rows), lengths) * _FEATURES
        else:
            at += row * _FEATURES
        have[at[inside]] = True
    words = words_of(piece, SPACED)
    n = len(words.hashes)
    if n:
        kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8).astype(np.int64)
        length = np.minimum(words.ends - words.starts, 15) // 3
        again = np.zeros(n, np.int64)
        again[1:] = words.hashes[1:] == words.hashes[:-1]
        shape = ((kinds[words.starts] * 5 + kinds[words.ends - 1]) * 6 + length) * 2 + again
        row = np.repeat(np.arange(rows), words.counts)
        # The run ends where the text does: a text of one word has the run (word, none, none).
        second, third = np.full(n, 999), np.full(n, 999)
        second[:-1] = np.where(row[1:] == row[:-1], shape[1:], 999)
        third[:-2] = np.where(row[2:] == row[:-2], shape[2:], 999)
        grams = mix(((shape * 1000 + second) * 1000 + third).astype(np.uint64))
        have[row * _FEATURES + (1 << BITS) + (grams >> np.uint64(64 - BITS)).astype(np.int64)] = True
    return have.reshape(rows, _FEATURES)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    scales: np.ndarray
    curve: tuple[float, float]

    def margins(self, have: np.ndarray) -> np.ndarray:
        x = have.astype(np.float32) @ np.column_stack([self.weights * self.scales, self.scales**2]).astype(np.float32)
        return x[:, 0] / np.sqrt(np.maximum(x[:, 1], 1e-9))


def _train(texts: list[np.ndarray], labels: np.ndarray, scales: np.ndarray, cost: float = 1.0, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Weights for unit-length rows: minimise half their square plus ``cost`` times the hinge losses."""
    random, w = np.random.default_rng(seed), np.zeros(len(scales))
    sign = np.where(labels == 1, 1.0, -1.0)
    # The rarer class counts as much as the other one.
    limit = np.where(labels == 1, cost * len(labels) / (2 * (labels == 1).sum()), cost * len(labels) / (2 * (labels == 0).sum()))
    values = [scales[t] / max(1e-9, float(np.sqrt((scales[t] ** 2).sum()))) for t in texts]
    duals = np.zeros(len(texts))
    for _ in range(rounds):
        for i in random.permutation(len(texts)):
            slope = sign[i] * (values[i] @ w[texts[i]]) - 1
            new = min(max(duals[i] - slope, 0.0), limit[i])
            if new != duals[i]:
                w[texts[i]] += (new - duals[i]) * sign[i] * values[i]
                duals[i] = new
    return w


def fit(training: DataFrame) -> QualityModel | None:
    """Learn from (text, label) rows; at most ``TRAINING_ROWS`` are meant to be given.

    The driver receives each text's n-gram numbers, never more than there are
    table cells. Two thirds of the texts train the linear model and one third the
    curve. Without texts of both classes there is no model.
    """

    def grams(piece: Slice) -> dict[str, object]:
        return {"grams": pa.array([np.flatnonzero(x).astype(np.int32) for x in _present(piece)], pa.list_(pa.int32()))}

    rows = map_texts(training, grams, "grams ARRAY<INT>", slice_rows=SLICE_ROWS).toArrow()
    texts = [np.asarray(t.values) for t in rows["grams"] if len(t)] if len(rows) else []
    labels = np.array([y for y, t in zip(rows["label"].to_pylist(), rows["grams"]) if len(t)])
    order = np.lexsort([[int(t.sum()) for t in texts], [len(t) for t in texts]]) if texts else []
    texts, labels = [texts[i] for i in order], labels[order] if texts else labels
    part = np.arange(len(labels)) % 3 < 2
    if len({*labels[part]}) < 2 or len({*labels[~part]}) < 2:
        return None
    have = {y: np.bincount(np.concatenate([texts[i] for i in np.flatnonzero(part & (labels == y))]), minlength=_FEATURES) + 1.0 for y in (0, 1)}
    scales = np.log(have[1] / have[1].sum()) - np.log(have[0] / have[0].sum())
    scales[(have[0] + have[1]) < 4] = 0.0
    chosen = np.flatnonzero(part)
    weights = _train([texts[i] for i in chosen], labels[chosen], scales)
    rest = np.flatnonzero(~part)
    margin = np.array([weights[texts[i]] @ scales[texts[i]] / max(1e-9, float(np.sqrt((scales[texts[i]] ** 2).sum()))) for i in rest])
    curve = fit_logistic(np.column_stack([np.ones(len(rest)), margin]), labels[rest])
    return QualityModel(weights, scales, (float(curve[0]), float(curve[1])))


def score_texts(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Replace ``text`` by ``score``, the probability that it is a good text.

    NULL and empty texts have no n-grams and get the score of margin 0. Without
    a model every score is 0.5. Other columns are passed on.
    """

    def work(piece: Slice) -> dict[str, object]:
        if model is None:
            return {"score": np.full(piece.rows, 0.5)}
        return {"score": sigmoid(model.curve[0] + model.curve[1] * model.margins(_present(piece)).astype(np.float64))}

    return map_texts(docs.drop("score"), work, "score DOUBLE", slice_rows=SLICE_ROWS)
