"""Language-model scores by deleted interpolation of word and letter frequencies.

A text is a sequence of lower-case words and an end. The chance of a word mixes how
often it occurs with the chance of its spelling, so unknown words get sensible chances
too. A spelling is scored letter by letter: each byte's chance mixes its maximum-likelihood
estimates after the last zero to ``HISTORY`` bytes of the word. The weights of that mixture
depend on how often the two longest histories were seen (in buckets of powers of two). All
weights are learned by expectation-maximisation on a twentieth of the documents, with the
counts of all others; the final counts hold both.

Words come back within a text. So a word's chance is also mixed with its share of the words
before it in the same text, with a weight that depends on how many there are.

Every distinct word is counted and scored once, in a Spark table that grows with the texts;
texts only look their words up. n-grams are counted over that table. An n-gram's estimates
follow from those of the n-gram without its first byte, so each step joins at most 256
n-grams to one, and no frequent letter pair gathers in a single task.

The most frequent ``HEAD_WORDS`` words, which make up most of a text, are looked up inside
the tasks that read the texts; all others are joined with the table of words, so nothing is
left out. As a yardstick every text also gets its log probability by plain word frequency.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.tables import saved
from basketlab.llm.textbatch import LOWER, SPACED, Slice, constants, slices, words_of

HISTORY = 5
HEAD_WORDS = 1 << 17
HELD_OUT_SHARE = 20
ROUNDS = 20
_LEVELS = 16
_PLACES = 24
_BUCKETS = _LEVELS * _LEVELS
# No UTF-8 text holds the byte of the pad, and no word holds a space or a line end.
_PAD, _SPACE, _STOP = 255, 32, "\n"
_END = int(constants(1, 41).view(np.int64)[0])


def _spelled(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of a UTF-8 text as an Arrow column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = text[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of some texts, and how often they occur in texts of role 1 and of role 2."""
    names = ["word", "letters", "counted", "held_out"]
    for batch in batches:
        roles = batch.column(0).to_numpy()
        for piece in slices(batch.column(1), 1 << 21, 1 << 16):
            found = words_of(piece, SPACED)
            own = roles[piece.first_row : piece.first_row + piece.rows]
            role = np.repeat(own, found.counts)
            coded = pa.array(found.hashes.view(np.int64)).dictionary_encode()
            at, word = coded.indices.to_numpy(), coded.dictionary.to_numpy()
            place = np.zeros(len(word), np.int64)
            place[at] = np.arange(len(at))
            text = np.frombuffer(piece.data.tobytes().translate(LOWER), np.uint8)
            counts = [np.bincount(at[role == r], minlength=len(word)) for r in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(word), _spelled(text, found.starts[place], found.ends[place]), *map(pa.array, counts)], names)
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (_END, _STOP, np.sum(own == 1), np.sum(own == 2))], names)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, letters, counted, held_out) of every distinct word of (role, text), told apart by a 64-bit hash.

    Texts of role 1 count, those of role 2 are held out, and all others only show which
    words must be scored. The end of a text is a word too.
    """
    schema = "word BIGINT, letters STRING, counted BIGINT, held_out BIGINT"
    return texts.select("role", "text").mapInArrow(_distinct_words, schema).groupBy("word", "letters").agg(
        F.sum("counted").alias("counted"), F.sum("held_out").alias("held_out")
    )


def _grams(piece: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and n-gram of each byte of some words and of the space behind each word.

    An n-gram is a byte and the ``HISTORY`` bytes before it as one number, the byte itself lowest.
    """
    sizes = np.diff(piece.offsets)
    begins = piece.offsets[:-1] + np.arange(piece.rows) * (HISTORY + 1)
    line = np.full(len(piece.data) + piece.rows * (HISTORY + 1), _PAD, np.int64)
    line[np.repeat(begins + HISTORY - piece.offsets[:-1], sizes) + np.arange(len(piece.data))] = piece.data
    line[begins + HISTORY + sizes] = _SPACE
    grams = line.copy()
    for k in range(1, HISTORY + 1):
        grams[k:] |= line[:-k] << 8 * k
    row = np.repeat(np.arange(piece.rows), sizes + 1)
    return row, grams[line != _PAD]


def _word_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(k).to_numpy() for k in (1, 2)]
        for piece in slices(batch.column(0), 1 << 20, 1 << 16):
            row, grams = _grams(piece)
            coded = pa.array(grams).dictionary_encode()
            at = coded.indices.to_numpy()
            counts = [np.bincount(at, c[piece.first_row :][row]).astype(np.int64) for c in columns]
            yield pa.RecordBatch.from_arrays([coded.dictionary, *map(pa.array, counts)], ["gram", "counted", "held_out"])


def gram_counts(words: DataFrame) -> DataFrame:
    """(gram, counted, held_out): how often each n-gram occurs in all words."""
    return words.select("letters", "counted", "held_out").mapInArrow(_word_grams, "gram BIGINT, counted BIGINT, held_out BIGINT").groupBy("gram").agg(
        F.sum("counted").alias("counted"), F.sum("held_out").alias("held_out")
    )


def estimates(grams: DataFrame, n: Column, asked: Column) -> DataFrame:
    """(gram, held_out, estimates) of the n-grams where ``asked`` holds, with ``n`` as their counts.

    The list holds the last byte's estimates after 0, 1, ... bytes of history, then how
    often the two longest histories were seen.
    """
    known = None
    for history in range(HISTORY + 1):
        own = F.col("gram").bitwiseAND((1 << 8 * (history + 1)) - 1)
        level = grams.groupBy(own.alias("gram")).agg(
            F.sum(n).alias("n"), F.sum("held_out").alias("held_out"), F.max(asked).alias("asked"),
        )
        # A history is followed by at most 256 different bytes.
        level = level.groupBy(F.shiftright("gram", 8).alias("before")).agg(
            F.sum("n").alias("seen"), F.collect_list(F.struct("gram", "n", "held_out", "asked")).alias("bytes")
        ).select("seen", F.inline("bytes")).where("asked").select(
            "gram", "held_out", F.col("seen").cast("double").alias("seen"), (F.col("n") / F.greatest("seen", F.lit(1))).alias("chance"),
        )
        if known is None:
            known = level.select("gram", "held_out", F.array("chance").alias("chances"), F.lit(0.0).alias("shorter"), "seen")
            continue
        shorter = known.select(F.col("gram").alias("ending"), "chances", F.col("seen").alias("shorter"))
        known = level.join(shorter, F.col("gram").bitwiseAND((1 << 8 * history) - 1) == F.col("ending")).select(
            "gram", "held_out", F.concat("chances", F.array("chance")).alias("chances"), "shorter", "seen",
        )
    return known.select("gram", "held_out", F.concat("chances", F.array("shorter", "seen")).alias("estimates"))


def _mixed(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each row of estimates, and each history length's part of the chance; the last part is the same for all bytes."""
    shorter, longer = np.minimum(np.log2(values[:, -2:].T + 1), _LEVELS - 1).astype(np.int64)
    bucket = longer * _LEVELS + shorter
    return bucket, np.concatenate([values[:, :-2].T, np.full((1, len(values)), 1 / 256)]) * weights[:, bucket]


def _rows_of(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, HISTORY + 3)


def mixture_weights(evidence: DataFrame) -> np.ndarray:
    """Weight of each history length in each bucket, from (held_out, estimates) of all held-out n-grams.

    The driver gets one sum per weight and round.
    """
    weights = np.full((HISTORY + 2, _BUCKETS), 1 / (HISTORY + 2))

    def expected(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(weights.shape)
        for batch in batches:
            bucket, share = _mixed(_rows_of(batch.column(1)), weights)
            share *= batch.column(0).to_numpy() / share.sum(axis=0)
            sums += np.stack([np.bincount(bucket, s, minlength=_BUCKETS) for s in share])
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["cell", "n"])

    evidence = evidence.select("held_out", "estimates")
    for _ in range(ROUNDS):
        now = weights
        shares = evidence.mapInArrow(lambda batches: expected(batches, now), "cell BIGINT, n DOUBLE").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        sums = np.full(weights.size, 0.01)
        sums[shares["cell"].to_numpy()] += shares["n"].to_numpy()
        sums = sums.reshape(weights.shape)
        weights = sums / sums.sum(axis=0)
    return weights


def spelling_scores(words: DataFrame, runs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``spelling``, the log10 chance of a word's letters, from the estimates of its n-grams."""

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, parts = _mixed(_rows_of(batch.column(1)), weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.minimum(np.log10(parts.sum(axis=0)), 0))], ["gram", "chance"])

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(1), 1 << 20, 1 << 16):
                row, grams = _grams(piece)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first_row, piece.rows).take(pa.array(row)), pa.array(grams)], ["word", "gram"])

    letters = words.select("word", "letters").mapInArrow(positions, "word BIGINT, gram BIGINT")
    known = runs.select("gram", "estimates").mapInArrow(chances, "gram BIGINT, chance DOUBLE")
    spelling = letters.join(known, "gram").groupBy("word").agg(F.sum("chance").alias("spelling"))
    return words.select("word", "counted", "held_out").join(spelling, "word")


def word_weight(held_out: DataFrame, total: int) -> float:
    """Weight of a word's own frequency against its spelling, from (held_out, counted, spelling) of all held-out words."""
    weight = 0.5
    for _ in range(ROUNDS):
        whole = F.col("counted") * (weight / max(total, 1))
        share = whole / (whole + F.greatest(F.pow(F.lit(10.0), "spelling"), F.lit(1e-300)) * (1 - weight))
        found, n = held_out.agg(F.sum(share * F.col("held_out")), F.sum("held_out")).first()
        weight = ((found or 0) + 0.5) / ((n or 0) + 1)
    return weight


def _tokens(piece: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and end of each text, each text's first one, their share of the words before them, and the level of that number."""
    found = words_of(piece, SPACED)
    token = np.insert(found.hashes.view(np.int64), found.first[1:], _END)
    first = found.first + np.arange(piece.rows + 1)
    row = np.repeat(np.arange(piece.rows), np.diff(first))
    place = np.arange(len(token)) - first[row]
    own = token ^ constants(piece.rows, 47).view(np.int64)[row]
    order = np.argsort(own, kind="stable")
    begins = np.flatnonzero(np.diff(own[order], prepend=~own[order[:1]]))
    earlier = np.zeros(len(token), np.int64)
    earlier[order] = np.arange(len(token)) - np.repeat(begins, np.diff(begins, append=len(token)))
    return token, first, earlier / np.maximum(place, 1), np.minimum(np.log2(place + 1), _PLACES - 1).astype(np.int64)


def repeat_weights(texts: DataFrame, words: DataFrame) -> np.ndarray:
    """Weight of the words before in a text, per level of their number, from held-out texts and (word, chance) of their words."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(0), 1 << 18):
                token, _, share, level = _tokens(piece)
                yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(share), pa.array(level)], ["word", "share", "level"])

    seen = texts.select("text").mapInArrow(tokens, "word BIGINT, share DOUBLE, level BIGINT")
    evidence = saved(seen.join(words, "word").select("level", (F.col("share") / F.greatest("chance", F.lit(1e-300))).alias("gain")), "repeated_words")
    weights = np.full(_PLACES, 0.1)
    for _ in range(ROUNDS):
        weight = F.get(F.array(*map(F.lit, weights.tolist())), F.col("level").cast("int"))
        part = weight * F.col("gain") / (weight * F.col("gain") + 1 - weight)
        found = evidence.groupBy("level").agg(F.sum(part).alias("part"), F.count("*").alias("n")).toArrow()
        weights = np.full(_PLACES, 0.01)
        weights[found["level"].to_numpy()] = (found["part"].to_numpy() + 0.01) / (found["n"].to_numpy() + 1)
    return weights


def score_words(words: DataFrame, held_out_texts: DataFrame) -> tuple[DataFrame, int, int, np.ndarray]:
    """(word, n, score) of every word of a table like that of ``word_counts``, all counted words, the distinct ones, and ``repeat_weights``."""
    both = F.col("counted") + F.col("held_out")
    counted, total, distinct = words.agg(
        F.coalesce(F.sum("counted"), F.lit(0)), F.coalesce(F.sum(both), F.lit(0)), F.count_if(both > 0)
    ).first()
    grams = saved(gram_counts(words), "letter_runs")
    evidence = saved(estimates(grams, F.col("counted"), F.col("held_out") > 0), "held_out_runs")
    weights = mixture_weights(evidence)
    held_out = saved(spelling_scores(words.where("held_out > 0"), evidence, weights), "held_out_words")
    weight = word_weight(held_out, counted)
    learned = F.col("counted") * (weight / max(counted, 1)) + F.pow(F.lit(10.0), "spelling") * (1 - weight)
    repeats = repeat_weights(held_out_texts, held_out.select("word", learned.alias("chance")))
    spelled = spelling_scores(words, estimates(grams, both, F.lit(True)), weights)
    # Of a very long word's chance only the logarithm can be written down.
    rare = F.col("spelling") + float(np.log10(1 - weight))
    chance = F.when(both > 0, F.log10(both * (weight / max(total, 1)) + F.pow(F.lit(10.0), rare))).otherwise(rare)
    return saved(spelled.select("word", both.alias("n"), F.least(chance, F.lit(0.0)).alias("score")), "word_scores"), total, distinct, repeats


def score_documents(docs: DataFrame, allowed: Column) -> DataFrame:
    """Per row: tokens, known tokens, and log10 probability of the text by word frequency and by the model.

    ``docs`` has ``doc_id`` and ``text``; counts come from rows where ``allowed`` holds.
    NULL and empty texts consist of the end token. Repeated rows are scored one by one.
    """
    apart = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(43)), F.lit(HELD_OUT_SHARE)) == 0, F.lit(False))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit("")).alias("text")
    role = F.when(allowed, F.when(apart, 2).otherwise(1)).otherwise(0).alias("role")
    texts = docs.select(role, text)
    words, tokens, distinct_words, repeats = score_words(saved(word_counts(texts), "word_counts"), texts.where("role = 2"))
    below = float(np.log10(max(tokens + 0.5 * (distinct_words + 1), 0.5)))
    head = words.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    order = np.argsort(head["word"].to_numpy())
    # The last entry stands for words that are not among the most frequent ones.
    frequent = np.append(head["word"].to_numpy()[order], np.iinfo(np.int64).max)
    count = np.append(head["n"].to_numpy()[order], 0)
    base = np.log10(count + 0.5) - below
    score = np.append(head["score"].to_numpy()[order], 0.0)

    own = ("doc_id", "n_tokens", "n_frequent", "frequent_base", "frequent_score")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(2), 1 << 18):
                token, first, share, level = _tokens(piece)
                repeated, fresh = repeats[level] * share, 1 - repeats[level]
                at = np.searchsorted(frequent, token)
                known = frequent[at] == token
                row, at = np.repeat(np.arange(piece.rows), np.diff(first))[known], at[known]
                rest = np.concatenate([[0], np.cumsum(~known)])[first].astype(np.int32)
                chance = np.where(repeated[known] > 0, np.log10(fresh[known] * 10 ** score[at] + repeated[known]), score[at] + np.log10(fresh[known]))
                sums = [np.bincount(row, v, minlength=piece.rows) for v in (count[at] > 0, base[at], chance)]
                others = pa.StructArray.from_arrays([pa.array(v[~known]) for v in (token, repeated, fresh)], ["word", "repeated", "fresh"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(piece.first_row, piece.rows) for k in range(2)]
                    + [pa.array(np.diff(first)), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])]
                    + [pa.ListArray.from_arrays(pa.array(rest), others)], ["_row", *own, "rest"],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", text).mapInArrow(
        look_up, f"_row BIGINT, doc_id {id_type}, n_tokens BIGINT, n_frequent BIGINT, frequent_base DOUBLE, frequent_score DOUBLE, rest ARRAY<STRUCT<word: BIGINT, repeated: DOUBLE, fresh: DOUBLE>>"
    ).select("_row", *own, F.posexplode_outer("rest").alias("_at", "_other")).select("*", "_other.*")
    # A text's own figures stay on its first line only. A text without rare words has one line with a word of its own.
    first_line = F.coalesce(F.col("_at"), F.lit(0)) == 0
    lines = rows.select(
        "_row", *[F.when(first_line, F.col(c)).alias(c) for c in own],
        F.coalesce("word", F.xxhash64("_row")).alias("word"), F.col("word").isNotNull().alias("_rare"), "repeated", "fresh",
    )
    chance = F.when(F.col("repeated") > 0, F.log10(F.col("fresh") * F.pow(F.lit(10.0), "score_of_word") + F.col("repeated"))).otherwise(F.col("score_of_word") + F.log10("fresh"))
    rare = lambda value: F.coalesce(F.sum(F.when(F.col("_rare"), value)), F.lit(0))
    return lines.join(words.withColumnRenamed("score", "score_of_word"), "word", "left").groupBy("_row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_frequent") + rare((F.col("n") > 0).cast("long"))).alias("n_known"),
        (F.max("frequent_base") + rare(F.log10(F.col("n") + 0.5) - below)).alias("base_score"),
        (F.max("frequent_score") + rare(chance)).alias("score"),
    ).withColumn("train_tokens", F.lit(int(tokens))).drop("_row")
