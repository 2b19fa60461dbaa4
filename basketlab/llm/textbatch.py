"""Words and shingles of many texts at once, in numpy, straight from Arrow buffers.

Spark hands Python tasks batches of rows in Arrow's layout: all texts of a
batch lie behind each other in one UTF-8 buffer. The helpers here find the
words of a whole buffer with a few array operations, so no Python code runs per
word. A word is a run of bytes of one class; every byte of a non-ASCII letter
is above 0x7F, so classes that treat all non-ASCII characters alike can be
decided byte by byte.

Batches are cut into slices of about ``SLICE_BYTES`` of text, which keeps the
temporary arrays small whatever the batch holds. A text is never cut: one that
is longer than a slice gets a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 16
SLICE_ROWS = 4096
SHINGLE_WORDS = 5

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(separators: str) -> bytes:
    """A translation table: 1 for bytes that belong to a word, 0 for the given ASCII separators."""
    return bytes(int(b > 127 or chr(b) not in separators) for b in range(256))


#: Words are everything between white space (space, tab, line ends, vertical tab, form feed).
SPACED = byte_class(" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of non-ASCII characters.
ALNUM = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


#: A-Z to a-z; all other bytes stay.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = x ^ (x >> _U64(30))
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=_U64) * _U64(_BASE) + _U64(seed)) | _U64(1)


_SHINGLE_FACTORS = constants(64, 12)
_powers = {_BASE: np.ones(1, _U64), _INVERSE: np.ones(1, _U64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the next slice."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * _U64(pow(base, len(table), 1 << 64))])
    _powers[base] = table
    return table[:n]


@dataclass(frozen=True)
class Slice:
    """Neighbouring rows of a batch: their UTF-8 bytes and where each text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass(frozen=True)
class Words:
    """Words of a slice in text order: case-folded hash, byte span, and each text's first word.

    ``total`` holds running sums over the slice's bytes, from which the hash of
    any span follows without reading the bytes again.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    total: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[Slice]:
    """Cut an Arrow string column without NULLs into slices."""
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, positions, data = column.buffers()
    offsets = np.frombuffer(positions, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        end = min(max(end, at + 1), at + rows, len(column))
        yield Slice(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def words_of(piece: Slice, table: bytes) -> Words:
    """All words of a slice; ``table`` says which bytes belong to words."""
    offsets, n = piece.offsets, len(piece.data)
    text = piece.data.tobytes()
    inside = np.frombuffer(text.translate(table), np.uint8)
    before = np.zeros(n + 1, np.uint8)
    before[1:] = inside
    after = np.zeros(n + 1, np.uint8)
    after[:n] = inside
    before[offsets[:-1]] = 0  # a word never runs on into the next text
    after[offsets[1:]] = 0
    starts = np.flatnonzero(inside > before[:n])
    ends = np.flatnonzero(inside > after[1:]) + 1
    values = np.frombuffer(text.translate(LOWER), np.uint8).astype(_U64)
    values += _U64(1)
    values *= _power_table(_BASE, n)
    total = np.zeros(n + 1, _U64)
    np.cumsum(values, out=total[1:])
    hashes = _span_hashes(total, starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), total)


def _span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(total))[starts])


def prefixes(words: Words, length: int) -> np.ndarray:
    """Hash of the first ``length`` bytes of every word, or of the whole word if it is shorter."""
    return _span_hashes(words.total, words.starts, np.minimum(words.starts + length, words.ends))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, ignoring text borders."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, _U64)
    for j in range(length):
        out += hashes[j : j + n] * _SHINGLE_FACTORS[j]
    return mix(out)


def shingles(words: Words, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every shingle of a slice, in text order.

    A text with fewer words than ``length`` has one shingle, its whole word
    sequence; a text without words has none.
    """
    counts = words.counts
    row = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
    left = np.repeat(words.first[1:], counts) - np.arange(len(row))
    whole = np.flatnonzero(left >= length)
    all_runs = runs(words.hashes, length)
    short = np.flatnonzero((counts > 0) & (counts < length))
    value = np.zeros(len(short), _U64)
    for j in range(length - 1):
        at = words.first[short] + j
        there = j < counts[short]
        value[there] += words.hashes[at[there]] * _SHINGLE_FACTORS[j]
    rows = np.concatenate([row[whole], short])
    hashes = np.concatenate([all_runs[whole], mix(value)])
    if len(short):
        order = np.argsort(rows, kind="stable")
        rows, hashes = rows[order], hashes[order]
    return rows, hashes


def distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, sorted by row; 52 bits of a hash are kept."""
    key = (rows.astype(_U64) << _U64(52)) | (hashes >> _U64(12))
    key.sort()
    if len(key):
        key = key[np.concatenate([[True], key[1:] != key[:-1]])]
    return (key >> _U64(52)).astype(np.int64), key & _U64((1 << 52) - 1)


def map_texts(
    docs: DataFrame, work: Callable[[Slice], dict[str, object]], schema: str, text: str = "text",
    slice_bytes: int = SLICE_BYTES, slice_rows: int = SLICE_ROWS, keep_text: bool = False,
) -> DataFrame:
    """Add columns computed from a text column, slice by slice.

    ``work`` gets a slice and returns one array or list of values per new
    column, in row order. NULL texts reach it as empty ones, and are passed on as
    such. The text itself is only passed on with ``keep_text``; the other columns
    of ``docs`` always are.
    """
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [schema])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("_read" if keep_text else text))
            for piece in slices(column, slice_bytes, slice_rows):
                rest = [batch.column(batch.schema.get_field_index(n)).slice(piece.first_row, piece.rows) for n in names]
                new = work(piece)
                yield pa.RecordBatch.from_arrays(
                    rest + [v if isinstance(v, pa.Array) else pa.array(v) for v in new.values()], names + list(new)
                )

    # With keep_text the column must keep its NULLs, so the texts to read travel beside it.
    read = "_read" if keep_text else text
    return docs.withColumn(read, F.coalesce(F.col(text), F.lit(""))).mapInArrow(run, fields)
