"""Language of a text from a small bidirectional recurrent network over its bytes.

The network has gated recurrent units that read a text's bytes forwards and
backwards. From both states it gives every byte position a probability for each
language; a text's language is the one with the highest mean probability over
all its positions. Texts are read whole, in windows of ``WINDOW`` bytes that all
start from an empty state, so thousands of windows go through the network at once.

Training runs in numpy by backpropagation through time on windows drawn from a
bounded number of texts of each language, evenly over languages; it takes a few seconds and knows no language beforehand.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.llm.textbatch import Slice, constants, map_texts

WINDOW = 32
STATE = 8
TRAINING_ROWS = 2000
WINDOWS_PER_TEXT = 4
UNKNOWN = "und"
_SPACE = 32
_LETTERS = bytes(int(chr(b).isalpha() and b < 128) for b in range(256))
_GATES = ("update", "reset", "new")


def _gate(x: np.ndarray) -> np.ndarray:
    """A sigmoid in three straight pieces."""
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


@dataclass
class Reader:
    """One direction: a row per byte value and a square matrix for each gate."""

    inputs: dict[str, np.ndarray]
    states: dict[str, np.ndarray]

    @classmethod
    def new(cls, random: np.random.Generator) -> "Reader":
        draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        return cls({g: draw(256, STATE) for g in _GATES}, {g: draw(STATE, STATE) for g in _GATES})

    def read(self, columns: np.ndarray, keep: bool = False):
        """States after each byte of each window; ``columns`` holds one row per time step."""
        h = np.zeros((columns.shape[1], STATE), np.float32)
        out = np.empty((len(columns), *h.shape), np.float32)
        trace = []
        for t, b in enumerate(columns):
            z = np.take(self.inputs["update"], b, axis=0)
            z += h @ self.states["update"]
            z = _gate(z)
            r = np.take(self.inputs["reset"], b, axis=0)
            r += h @ self.states["reset"]
            r = _gate(r)
            c = np.take(self.inputs["new"], b, axis=0)
            c += (r * h) @ self.states["new"]
            np.tanh(c, out=c)
            if keep:
                trace.append((h, z, r, c))
            step = c - h
            step *= z
            h = np.add(h, step, out=out[t])
        return (out, trace) if keep else out

    def slopes(self, columns: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of all parameters, from the gradient of the loss by each state."""
        inputs = {g: np.zeros_like(v) for g, v in self.inputs.items()}
        states = {g: np.zeros_like(v) for g, v in self.states.items()}
        back = np.zeros_like(wanted[0])
        for t in range(len(columns) - 1, -1, -1):
            h, z, r, c = trace[t]
            d = back + wanted[t]
            dc = d * z * (1 - c * c)
            dz = d * (c - h) * 0.25 * ((z > 0) & (z < 1))
            dm = dc @ self.states["new"].T
            dr = dm * h * 0.25 * ((r > 0) & (r < 1))
            back = d * (1 - z) + dm * r + dz @ self.states["update"].T + dr @ self.states["reset"].T
            for gate, slope, before in (("update", dz, h), ("reset", dr, h), ("new", dc, r * h)):
                np.add.at(inputs[gate], columns[t], slope)
                states[gate] += before.T @ slope
        return [*inputs.values(), *states.values()]

    def parameters(self) -> list[np.ndarray]:
        return [*self.inputs.values(), *self.states.values()]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Reader
    backward: Reader
    output: np.ndarray

    def probabilities(self, columns: np.ndarray) -> np.ndarray:
        """(time, window, language) for windows of bytes given as one row per time step."""
        ahead = self.forward.read(columns)
        behind = self.backward.read(columns[::-1])[::-1]
        x = ahead @ self.output[:STATE]
        x += behind @ self.output[STATE:-1]
        x += self.output[-1]
        np.exp(x, out=x)
        x /= x.sum(axis=2, keepdims=True)
        return x


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 300, batch: int = 256, seed: int = 3) -> LanguageModel:
    """Fit the network to windows of bytes (one row each) and the index of their language."""
    random = np.random.default_rng(seed)
    output = np.zeros((2 * STATE + 1, len(languages)), np.float32)
    model = LanguageModel(languages, Reader.new(random), Reader.new(random), output)
    parameters = [*model.forward.parameters(), *model.backward.parameters(), output]
    mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    by_language, sizes = np.argsort(labels, kind="stable"), np.bincount(labels, minlength=len(languages))
    for step in range(1, steps + 1):
        drawn = random.integers(0, len(languages), batch)
        pick = by_language[(np.cumsum(sizes) - sizes)[drawn] + random.integers(0, sizes[drawn])]
        columns, truth = np.ascontiguousarray(windows[pick].T), labels[pick]
        ahead, trace_ahead = model.forward.read(columns, keep=True)
        behind, trace_behind = model.backward.read(columns[::-1], keep=True)
        both = np.concatenate([ahead, behind[::-1]], axis=2)
        x = both @ output[:-1] + output[-1]
        x = np.exp(x - x.max(axis=2, keepdims=True))
        x /= x.sum(axis=2, keepdims=True)
        x[:, np.arange(batch), truth] -= 1
        x /= batch * len(columns)
        back = x @ output[:-1].T
        slopes = [
            *model.forward.slopes(columns, trace_ahead, back[:, :, :STATE]),
            *model.backward.slopes(columns[::-1], trace_behind, back[::-1, :, STATE:]),
            np.concatenate([np.tensordot(both, x, ((0, 1), (0, 1))), x.sum(axis=(0, 1))[None]]),
        ]
        rate = 0.02 * (1 - step / (steps + 1)) + 0.001
        for p, g, m, s in zip(parameters, slopes, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def _windows(piece: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all windows (one row per time step), which of them are text, and each text's first window."""
    lengths = np.diff(piece.offsets)
    per_text = -(-lengths // WINDOW)
    first = np.concatenate([[0], np.cumsum(per_text)])
    text = np.repeat(np.arange(piece.rows), per_text)
    start = piece.offsets[text] + (np.arange(len(text)) - first[text]) * WINDOW
    at = start + np.arange(WINDOW)[:, None]
    inside = at < piece.offsets[text + 1]
    padded = np.append(piece.data, np.zeros(WINDOW, np.uint8))
    return np.where(inside, padded[at], _SPACE), inside, first


def _has_letters(text: bytes) -> bool:
    return 1 in text.translate(_LETTERS) or any(c.isalpha() for c in text.decode("utf-8", "replace"))


def _label_slice(piece: Slice, model: LanguageModel) -> dict[str, object]:
    columns, inside, first = _windows(piece)
    sums = np.zeros((columns.shape[1] + 1, len(model.languages)))
    if columns.shape[1]:
        p = model.probabilities(columns)
        sums[1:] = np.cumsum((p * inside[:, :, None]).sum(axis=0), axis=0, dtype=np.float64)
    pooled = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(piece.offsets), 1)[:, None]
    data = piece.data.tobytes()
    known = [_has_letters(data[a:b]) for a, b in zip(piece.offsets[:-1], piece.offsets[1:])]
    best = pooled.argmax(axis=1)
    return {
        "lang_pred": [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)],
        "score": np.where(known, np.clip(pooled.max(axis=1), 0, 1), 0.0),
    }


def _draw_windows(piece: Slice) -> dict[str, object]:
    """A few windows of each text at places fixed by its length and its place among the windows."""
    columns, inside, first = _windows(piece)
    drawn = []
    for a, b, n in zip(first[:-1], first[1:], np.diff(piece.offsets)):
        turns = constants(WINDOWS_PER_TEXT, int(n)) % np.uint64(max(b - a, 1))
        drawn.append([columns[:, a + int(k)].tobytes() for k in np.unique(turns)] if b > a else [])
    return {"windows": pa.array(drawn, pa.list_(pa.binary()))}


def fit(docs: DataFrame, allowed: Column, limit: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of at most ``limit`` documents of each language where ``allowed`` holds.

    They are chosen by a hash of their id, so rare languages are learned as well as
    frequent ones. Without any usable row there is no model.
    """
    usable = docs.where(allowed & F.col("lang").isNotNull() & F.col("text").isNotNull())
    ids = usable.select("doc_id", "lang").distinct()
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    # About twice the wanted number per language goes on to the exact choice, however many there are.
    near = ids.join(F.broadcast(ids.groupBy("lang").agg(F.count("*").alias("_n"))), "lang").where(place * F.col("_n") <= 2 * limit + 20)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= limit).select("doc_id", "lang")
    texts = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"]).select("text", "lang")
    drawn = map_texts(texts, _draw_windows, "windows ARRAY<BINARY>").select("lang", F.explode("windows").alias("w"))
    rows = drawn.toPandas().sort_values(["lang", "w"], ignore_index=True)
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    windows = np.frombuffer(b"".join(map(bytes, rows["w"])), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.searchsorted(languages, rows["lang"]), languages)


def label_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``, its mean probability over all positions.

    NULL texts and texts without a letter are ``und`` with score 0, and so is
    every text if there is no model. Other columns are passed on.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.drop("text").withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    return map_texts(docs, lambda piece: _label_slice(piece, model), "lang_pred STRING, score DOUBLE", slice_bytes=1 << 18)
