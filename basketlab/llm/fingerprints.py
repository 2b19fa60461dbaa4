"""Document fingerprints: MinHash signatures over five-word shingles.

For each of ``HASHES`` universal hash functions a signature keeps the least
value over a text's shingles, cut to 16 bits. The share of equal places in two
signatures estimates the Jaccard similarity of the shingle sets. Equal texts have
equal signatures.

``similar_documents`` finds pairs: signatures are cut into bands, equal bands are
joined in Spark, and the Jaccard similarity of the full sets confirms each pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.llm.links import confirmed_links, shingle_sets
from basketlab.llm.tables import saved
from basketlab.llm.textbatch import SPACED, Slice, constants, map_texts, shingles, words_of

HASHES = 64
BAND = 4
_FACTORS = (constants(HASHES, 21) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (constants(HASHES, 22) >> np.uint64(32)).astype(np.uint32)
_BYTES = 2 * HASHES


def signatures(piece: Slice) -> np.ndarray:
    """One row of ``HASHES`` 16-bit values per text; all zero for a text without words."""
    rows, hashes = shingles(words_of(piece, SPACED))
    out = np.zeros((piece.rows, HASHES), np.uint16)
    if len(rows):
        begins = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        x = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(HASHES):
            least = np.minimum.reduceat(x * _FACTORS[k] + _OFFSETS[k], begins)
            least *= np.uint32(0x9E3779B1)  # the least values have few high bits, so spread them
            out[rows[begins], k] = least >> np.uint32(16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the rows of two signature tables."""
    return np.round((a == b).mean(axis=1), 6)


def _binary(values: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(_BYTES), len(values), [None, pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def fingerprints(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add ``fingerprint`` (binary); the text itself stays only if asked for.

    NULL and empty texts share the fingerprint of a text without words.
    """
    return map_texts(
        docs.drop("fingerprint"), lambda piece: {"fingerprint": _binary(signatures(piece))}, "fingerprint BINARY", keep_text=keep_text
    )


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(a, b, similarity): ids of documents whose texts share at least ``percent`` of their shingles.

    Texts with the same shingles take part once, by their smallest id. Members of
    a band are paired with the band's first text only, so a group of near copies gives
    a star, not all pairs.
    """

    def work(piece: Slice) -> dict[str, object]:
        return {"fingerprint": _binary(signatures(piece)), "class": shingle_sets(piece)[3]}

    marked = map_texts(docs.select("doc_id", "text").where("doc_id is not null"), work, "fingerprint BINARY, class BIGINT")
    marked = saved(marked.where(F.col("fingerprint") != F.lit(bytes(_BYTES))), "fingerprints")
    first = marked.groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    bands = marked.dropDuplicates(["class"]).select("class", F.posexplode(F.array(*[
        F.substring("fingerprint", 1 + 2 * BAND * k, 2 * BAND) for k in range(HASHES // BAND)
    ])).alias("band", "value"))
    heads = bands.groupBy("band", "value").agg(F.min("class").alias("a"))
    pairs = bands.join(heads, ["band", "value"]).where("class > a").select("a", F.col("class").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(first.select(F.col("class").alias(side), F.col("doc_id").alias(f"id_{side}")), side)
    named = saved(pairs, "fingerprint_pairs")
    return confirmed_links(docs, named, percent).join(named, ["a", "b"]).select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"), (F.col("common") / F.col("together")).alias("similarity")
    )


def _pack_slice(piece: Slice) -> dict[str, object]:
    """Each text's fingerprint, and the text compressed for its way to the neighbour."""
    data = piece.data.tobytes()
    packed = [zlib.compress(data[a:b], 1) for a, b in zip(piece.offsets[:-1], piece.offsets[1:])]
    return {"fingerprint": _binary(signatures(piece)), "packed": pa.array(packed, pa.binary())}


def with_next_text(texts: DataFrame, ids: DataFrame, parts: int) -> DataFrame:
    """(doc_id, packed, fingerprint, next_packed, next_fingerprint): each row and the one with the next higher ``doc_id``.

    Texts are compressed one by one, as they all have to be shuffled. The last row is
    followed by the first. Rows without an id come last; rows that share an id
    follow each other by a hash of their text. ``ids`` holds the ids alone. They
    are cut into ``parts`` ranges of about equal row counts at fixed points; each
    range also gets a copy of the row that follows it, so no range needs to see
    another one.
    """
    points = [p for p in ids.select(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 10_000)).first()[0] or []]
    splits = [-float("inf"), *sorted({float(p) for p in points} or {0.0}), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="_id", outputCol="_range", handleInvalid="keep")

    def ranged(df: DataFrame) -> DataFrame:
        return cut.transform(df.withColumn("_id", F.col("doc_id").cast("double"))).drop("_id")

    by_range = Window.orderBy("_range")
    first_ids = ranged(ids).groupBy("_range").agg(F.min("doc_id").alias("doc_id"))
    before = F.coalesce(F.lag("_range").over(by_range), F.max("_range").over(Window.partitionBy()))
    # One row per range. As a written table its size is known, so the texts are not shuffled for this join.
    first_ids = saved(first_ids.select(before.alias("_before"), F.col("doc_id").alias("_first")), "range_starts")
    texts = texts.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
    followers = (
        texts.join(first_ids, texts["doc_id"].eqNullSafe(F.col("_first"))).groupBy("_before")
        .agg(F.min_by(F.struct(*texts.columns), "_tie").alias("row"))
        .select("row.*", F.col("_before").alias("_range"), F.lit(1).alias("_copy"))
    )
    order = Window.partitionBy("_range").orderBy("_copy", "doc_id", "_tie")
    rows = ranged(texts).withColumn("_copy", F.lit(0)).unionByName(followers)
    return (
        map_texts(rows, _pack_slice, "fingerprint BINARY, packed BINARY")
        .withColumn("_next", F.lead(F.struct("packed", "fingerprint")).over(order)).where("_copy = 0")
        .select("doc_id", "packed", "fingerprint", F.col("_next.packed").alias("next_packed"), F.col("_next.fingerprint").alias("next_fingerprint"))
    )


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack both texts of a row and put the start of the next one in place of the last half."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            lengths, edited = [], []
            for own, other in zip(part.column("packed"), part.column("next_packed")):
                text, following = (zlib.decompress(x.as_buffer()).decode("utf-8", "replace") for x in (own, other))
                half = len(text) // 2
                lengths.append(len(text))
                edited.append(text[: len(text) - half] + following[:half])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(edited, pa.string()), part.column("fingerprint"), part.column("next_fingerprint")],
                ["doc_id", "n_chars", "text", "fingerprint", "next_fingerprint"],
            )


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprint of each text and of an edited one, and how alike they and the next text are.

    The edited text has its last half replaced by as many first characters of the
    next document (by id; after the last the first). NULL texts count as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next_text(texts, docs.select("doc_id"), parts)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ready = rows.mapInArrow(
        _edited, f"doc_id {id_type}, n_chars BIGINT, text STRING, fingerprint BINARY, next_fingerprint BINARY"
    ).withColumn("edited_sha256", F.sha2(F.col("text"), 256))
    compared = map_texts(ready, lambda piece: {"edited_fingerprint": _binary(signatures(piece))}, "edited_fingerprint BINARY")
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        equal_share("fingerprint", "edited_fingerprint").alias("near_edited"),
        equal_share("fingerprint", "next_fingerprint").alias("near_next"),
    )


def equal_share(a: str, b: str):
    """Share of equal 16-bit places of two binary signature columns."""
    same = [(F.substring(a, 1 + 2 * k, 2) == F.substring(b, 1 + 2 * k, 2)).cast("int") for k in range(HASHES)]
    return reduce(lambda x, y: x + y, same) / F.lit(float(HASHES))
