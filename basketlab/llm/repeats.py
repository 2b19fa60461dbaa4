"""Passages that repeat back to back inside one text, such as a line pasted ten times.

A *run* is a stretch of words in which the words ``period`` apart are equal, at
least ``LEAST_WORDS`` long, at least two periods long, and longer on neither side.

The words of a text are sorted by what follows them. Neighbours in that order
share a beginning, and the lengths of these shared beginnings form a tree of intervals:
the places of an interval are all places where one passage stands. Intervals are
joined from the longest passages to the shortest. Each lists its places in text order,
with the word to the left of each as its class. Two places of different classes that
meet when their intervals are joined share a passage that no neighbouring word
extends (a maximal pair). If they lie no farther apart than the passage is long, the
passage runs into its own copy: the pair is a run, as it stands.

Between two such places that are one period apart no third place can lie, so
only neighbours in the lists are compared.
"""

from __future__ import annotations

from bisect import bisect, insort
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.textbatch import Slice, map_texts

LEAST_WORDS = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _shared_beginnings(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places sorted by the words from there on, and how many words each shares with the next.

    The order of the first 2, 4, 8 ... words follows from the order of half as
    many. The end of the text sorts after every word.
    """
    n = len(words)
    levels = []
    rank = words
    while True:
        levels.append(np.append(rank, -1))
        reach = 1 << (len(levels) - 1)
        following = np.full(n, n, np.int64)
        following[: max(0, n - reach)] = rank[reach:]
        values, rank = np.unique(rank * (n + 1) + following, return_inverse=True)
        if len(values) == n:
            break
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    here, there = order[:-1], order[1:]
    shared = np.zeros(n - 1, np.int64)
    # The order of all places is known; lengths are put together from the largest equal blocks.
    for level in range(len(levels) - 1, -1, -1):
        block = levels[level]
        shared += (block[here + shared] == block[there + shared]).astype(np.int64) << level
    return order, shared


def runs_of(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word numbers below its length, by start and period."""
    if len(words) < least:
        return []
    order, shared = _shared_beginnings(words)
    # A run shares all but one period with its copy, which is at least half of it.
    long = shared >= (least + 1) // 2
    after, before = np.append(long, False), np.append(False, long)
    places = np.flatnonzero(after | before)
    depths = np.where(after, np.append(shared, 0), 0)[places]
    left = [-1, *words.tolist()]  # left[i] is the word before place i
    found: dict[tuple[int, int], int] = {}
    intervals: list[tuple[int, list[int]]] = []
    for place, depth in zip(order[places].tolist(), depths.tolist()):
        members = [place]
        while intervals and intervals[-1][0] >= depth:
            length, others = intervals.pop()
            few, many = sorted((members, others), key=len)
            for p in few:
                at = bisect(many, p)
                for q in many[max(0, at - 1) : at + 1]:
                    period = abs(p - q)
                    if period <= length and left[p] != left[q] and length + period >= least:
                        run = (min(p, q), length + period)
                        found[run] = min(period, found.get(run, period))
            for p in few:
                insort(many, p)
            members = many
        if depth:
            intervals.append((depth, members))
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, with the first period of each run only."""
    if not runs:
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return b" ".join(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))


def _search(piece: Slice) -> dict[str, object]:
    counts, runs, texts = [], [], []
    data, offsets = piece.data.tobytes(), piece.offsets.tolist()
    for begin, end in zip(offsets, offsets[1:]):
        words = data[begin:end].split()  # bytes are split at the six ASCII white-space characters only
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
        counts.append(len(words))
        runs.append(runs_of(ids))
        texts.append(_collapsed(words, runs[-1]))
    named = [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs]
    return {
        "n_words": pa.array(counts, pa.int64()),
        "runs": pa.array(named, pa.list_(_RUN)),
        "collapsed": pa.array(texts, pa.binary()).cast(pa.string()),
    }


def find_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row of ``docs``.

    ``runs`` holds (start, length, period) in words from 0, by start, then period;
    ``collapsed`` is the text with one period left of each run and single spaces
    between words. Words are divided by ASCII white space and compared as they are.

    NULL and blank texts have no words, no runs and an empty collapsed text.
    Repeated rows and NULL ids each keep their row; other columns are not read.
    Each text is searched by itself and whole, so nothing is shuffled.
    """
    return map_texts(
        docs.select("doc_id", "text"), _search,
        "n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING",
    )


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeat_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the
    smaller period; without a run its columns are NULL.
    """
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return (
        find_repeats(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.start")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.period")).alias("period"),
            F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
            _digest(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")).alias("runs_sha256"),
            _digest(F.col("collapsed")).alias("collapsed_sha256"),
        )
    )
