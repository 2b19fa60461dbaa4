"""Benchmark items that stand in documents, also with some words changed.

An item leaks if a document holds it with at most a quarter of its words
inserted, deleted or replaced. Words are lower-case runs of letters and digits; in
scripts that put no spaces between words, such as Chinese or Thai, every character is one.

Candidates come from an embedding that turns edit distance into Hamming distance:
a pointer walks through the words of a window, writes down the word it stands on
at every step, and moves on or stays depending on a random bit for that word and
step. Walks over two windows that differ by few edits soon meet again and write the
same. A key samples a few steps of a walk; equal keys are joined in Spark. Windows
start at an item's rarer words and have several lengths up to the item's; each is
walked ``WALKS`` times with other bits, so that edits seldom spoil all keys. A
window of a text counts if ``AGREEING`` of its walks match, which few unrelated ones do.
Items with fewer than ``LEAST_WORDS`` words have a single key, of all their words.

The exact edit distance between the item and the passage around the matches decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.tables import any_columns, saved
from basketlab.llm.textbatch import ALNUM, Slice, constants, map_texts, mix, runs, words_of

WINDOWS = (4, 8, 16)
WALKS = 4
AGREEING = 2
SAMPLED = 3
EDITS = 0.25
LEAST_WORDS = 4
FILTER_BITS = 24
#: Thai to Tibetan, Burmese, Khmer, kana, Chinese characters.
_UNSPACED = r"[\x{0E00}-\x{0FFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3000}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"
_SEEDS = constants(WALKS, 51)
_STEP = constants(64, 52)


def _sampled_steps() -> dict[tuple[int, int], list[int]]:
    """Steps that each key records, by walk and window length; the window's first word always counts too."""
    random = np.random.default_rng(53)
    return {(k, n): sorted(random.choice(np.arange(1, n * 3 // 2 + 1), SAMPLED, replace=False).tolist()) for k in range(WALKS) for n in WINDOWS}


_SAMPLES = _sampled_steps()


def window_keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(window length, key of each start) for every walk and length; ``ends`` is where each start's text ends."""
    padded = np.append(hashes, np.uint64(0))
    for k in range(WALKS):
        at = starts.copy()
        keys = {n: padded[starts] * _STEP[0] + np.uint64(k * 64 + n) for n in WINDOWS}
        for step in range(1, max(WINDOWS) * 3 // 2 + 1):
            here = np.where(at < ends, padded[at], np.uint64(0))
            at = np.minimum(at + ((mix(here ^ _SEEDS[k]) >> np.uint64(step)) & np.uint64(1)).astype(np.int64), ends)
            word = None
            for n in WINDOWS:
                if step in _SAMPLES[k, n]:
                    if word is None:
                        word = np.where(at < ends, padded[at], np.uint64(0))
                    keys[n] += word * _STEP[step]
        for n in WINDOWS:
            yield n, mix(keys[n])


def whole_keys(hashes: np.ndarray, length: int) -> np.ndarray:
    """Key of the ``length`` words from each position on, for items of just that many words."""
    return mix(runs(hashes, length) + np.uint64(length))


def _readable(text: str) -> Column:
    """A text in lower case, with spaces around each character of a script without spaces."""
    return F.regexp_replace(F.lower(text), _UNSPACED, " $0 ")


@dataclass(frozen=True)
class Filters:
    """Fixed-size tables that tell which words can start a window and which keys can belong to an item."""

    starts: np.ndarray
    keys: np.ndarray
    reach: int
    short: tuple[int, ...]

    @staticmethod
    def cells(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64((1 << FILTER_BITS) - 1)
        return (values & mask).astype(np.int64), (values >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def has_start(self, values: np.ndarray) -> np.ndarray:
        return self.starts[self.cells(values)[0]]

    def has_key(self, values: np.ndarray) -> np.ndarray:
        a, b = self.cells(values)
        return self.keys[a] & self.keys[b]


def _item_words(items: DataFrame) -> DataFrame:
    """(item_id, words): the word hashes of every usable item; repeated items appear once."""

    def work(piece: Slice) -> dict[str, object]:
        words = words_of(piece, ALNUM)
        return {"words": pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), pa.array(words.hashes.view(np.int64)))}

    texts = items.select("item_id", _readable("text").alias("text")).distinct()
    return map_texts(texts, work, "words ARRAY<BIGINT>").where(F.size("words") > 0)


def _item_keys(items: DataFrame) -> DataFrame:
    """(item_id, key, word) for the windows of each item; ``word`` is the window's first word.

    Windows start at words that at most one item in a hundred shares, or else at the
    item's rarest ones: always at more words than may be edited. The only window of an
    item of ``LEAST_WORDS`` words starts at its first word.
    """
    total = items.count()
    places = items.select("item_id", "words", F.posexplode("words").alias("at", "word"))
    shared = places.groupBy("word").agg(F.count_distinct("item_id").alias("items"))
    chosen = (
        places.join(shared, "word").groupBy("item_id", "words")
        .agg(F.array_sort(F.collect_list(F.struct("items", "at"))).alias("by_rarity"))
        .withColumn("fewest", F.ceil(F.size("words") * EDITS).cast("int") + 2)
        .select("item_id", "words", F.transform(
            F.filter("by_rarity", lambda x, i: (x["items"] <= max(2, total // 100)) | (i < F.col("fewest")) | ((x["at"] == 0) & (F.size("words") == LEAST_WORDS))), lambda x: x["at"]
        ).alias("starts"))
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words, starts in zip(*(batch.column(k).to_pylist() for k in range(3))):
                hashes, at = np.array(words, np.int64).view(np.uint64), np.array(starts, np.int64)
                if len(hashes) < LEAST_WORDS:
                    key = whole_keys(hashes, len(hashes)).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([item], pa.int64()), pa.array(key), pa.array(words[:1], pa.int64())], ["item_id", "key", "word"])
                    continue
                for n, keys in window_keys(hashes, at, np.full(len(at), len(hashes))):
                    fits = at + n <= len(hashes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * int(fits.sum()), pa.int64()), pa.array(keys[fits].view(np.int64)), pa.array(hashes[at[fits]].view(np.int64))],
                        ["item_id", "key", "word"],
                    )

    return chosen.mapInArrow(work, "item_id BIGINT, key BIGINT, word BIGINT").distinct()


def _filters(keys: DataFrame, reach: int, short: tuple[int, ...]) -> Filters:
    """Tables of fixed size, filled from the cells that items use."""
    tables = []
    for column, probes in (("word", 1), ("key", 2)):
        table = np.zeros(1 << FILTER_BITS, np.bool_)
        low = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
        high = F.shiftrightunsigned(column, 64 - FILTER_BITS)
        used = keys.select(F.explode(F.array(*[low, high][:probes])).alias("cell")).distinct().toArrow()
        table[used["cell"].to_numpy()] = True
        tables.append(table)
    return Filters(tables[0], tables[1], reach, short)


def _passages(piece: Slice, filters: Filters) -> dict[str, object]:
    """Stretches of each text around possible matches: first word, word hashes and keys found."""
    words = words_of(piece, ALNUM)
    starts = np.flatnonzero(filters.has_start(words.hashes))
    row = np.searchsorted(words.first, starts, side="right") - 1
    tried = list(window_keys(words.hashes, starts, words.first[row + 1]))
    hits = [filters.has_key(key) for _, key in tried]
    agreeing = {n: sum(h.astype(np.int8) for (m, _), h in zip(tried, hits) if m == n) for n in WINDOWS}
    hits = [np.flatnonzero(h & (agreeing[n] >= AGREEING)) for (n, _), h in zip(tried, hits)]
    for n in filters.short:
        fits = np.flatnonzero(starts + n <= words.first[row + 1])
        key = np.zeros(len(starts), np.uint64)
        key[fits] = whole_keys(words.hashes, n)[starts[fits]]
        tried.append((n, key))
        hits.append(fits[filters.has_key(key[fits])])
    found = np.concatenate(hits)
    keys = np.concatenate([key[hit] for (_, key), hit in zip(tried, hits)]).view(np.int64)
    out: list[list[dict]] = [[] for _ in range(piece.rows)]
    order = np.argsort(found, kind="stable")
    at, of, keys = starts[found[order]], row[found[order]], keys[order]
    # Matches of a text whose surroundings touch share a stretch.
    new = np.flatnonzero((np.diff(at) > 2 * filters.reach) | (np.diff(of) > 0)) + 1
    for a, b in zip(np.concatenate([[0], new]), np.concatenate([new, [len(at)]])):
        if b > a:
            low, high = words.first[of[a]], words.first[of[a] + 1]
            begin, end = max(low, at[a] - filters.reach), min(high, at[b - 1] + filters.reach)
            out[of[a]].append({"first_word": begin - low, "words": words.hashes[begin:end].view(np.int64), "keys": np.unique(keys[a:b])})
    kind = pa.struct([("first_word", pa.int64()), ("words", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])
    return {"passages": pa.array(out, pa.list_(kind))}


def best_place(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """(edits, first word, end word) of the part of ``words`` that is nearest to ``item``."""
    n = len(words)
    column = np.arange(n + 1)
    cost, begin = np.zeros(n + 1, np.int64), column.copy()
    for i, word in enumerate(item, 1):
        replaced = np.append(cost[0] + 1, cost[:-1] + (words != word))
        from_left = np.append(begin[0], begin[:-1])
        better = cost + 1 < replaced
        down, start = np.where(better, cost + 1, replaced), np.where(better, begin, from_left)
        # A word of the text that the item lacks costs one more than the place before it.
        level = down - column
        source = np.maximum.accumulate(np.where(level == np.minimum.accumulate(level), column, 0))
        cost, begin = down[source] + column - source, start[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, item_words, first_word, end_word): each item found in each document, at its best place.

    Items with fewer than ``LEAST_WORDS`` words must stand in a text unchanged. NULL and empty
    texts hold nothing. Rows of ``docs`` that share an id are taken together.
    """
    words = saved(_item_words(items.where("item_id is not null and text is not null")), "benchmark_words")
    longest = words.agg(F.max(F.size("words"))).first()[0]
    keys = saved(_item_keys(words), "benchmark_keys")
    short = words.select(F.size("words").alias("n")).where(F.col("n") < LEAST_WORDS).distinct().collect()
    filters = _filters(keys, int((longest or 0) * (1 + EDITS)) + 1, tuple(sorted(r.n for r in short)))
    texts = docs.select("doc_id", _readable("text").alias("text"))
    rows = map_texts(
        texts, lambda piece: _passages(piece, filters), "passages ARRAY<STRUCT<first_word: BIGINT, words: ARRAY<BIGINT>, keys: ARRAY<BIGINT>>>", slice_bytes=1 << 18
    )
    passages = saved(
        rows.where(F.size("passages") > 0).select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.*")
        .withColumn("passage", F.monotonically_increasing_id()), "passages",
    )
    candidates = passages.select("passage", F.explode("keys").alias("key")).join(keys.select("key", "item_id").distinct(), "key").select("passage", "item_id").distinct()
    pairs = candidates.join(passages.drop("keys"), "passage").join(words.withColumnRenamed("words", "item"), "item_id")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, item_id, first, text, item in zip(*(batch.column(k) for k in range(5))):
                text, item = np.asarray(text.values), np.asarray(item.values)
                edits, begin, end = best_place(item, text)
                if edits <= EDITS * len(item):
                    rows.append((doc_id.as_py(), item_id.as_py(), edits, len(item), first.as_py() + begin, first.as_py() + end))
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits", "item_words", "first_word", "end_word"])

    found = pairs.select(F.col("doc_id").cast("long"), F.col("item_id").cast("long"), "first_word", "words", "item").mapInArrow(
        verify, "doc_id BIGINT, item_id BIGINT, edits BIGINT, item_words BIGINT, first_word BIGINT, end_word BIGINT"
    )
    best = F.min(F.struct("edits", "first_word", "end_word", "item_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.edits", "best.item_words", "best.first_word", "best.end_word")


@any_columns
def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    Each row is judged by its own text, whatever its id; ids may be NULL or repeated.
    Rows with NULL or empty texts stay.
    """
    own_text = F.xxhash64("text")
    leaks = saved(find_leaks(docs.select(own_text.alias("doc_id"), "text"), items), "benchmark_leaks")
    gone = leaks.select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(gone, own_text == F.col("_leak"), "left_anti")
