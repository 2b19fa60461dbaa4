"""Near copies: texts linked by a Jaccard similarity of 0.75 or more over five-word shingles.

Each text class gets a SetSketch: for each of ``REGISTERS`` hash functions the
least exponentially distributed value over its shingles, cut to whole steps of
its logarithm. Sketches of two sets merge by taking the larger registers, and
the more alike two sets are, the more registers are equal.

Pairs are looked for in two passes:

1. Registers are cut into bands; classes with an equal band share a bucket. Each
   class is paired with the smallest class of each of its buckets, which gives a
   star and not all pairs. A likelihood estimate from both sketches drops
   hopeless pairs, and the full shingle sets confirm the rest.
2. Two classes in a bucket may be linked though neither is linked to the
   bucket's head. So in buckets that still hold several groups, classes outside
   the head's group are held against the others. A second sketch makes that
   affordable: one bit per cell tells whether an odd number of shingles fell into it.
   Two such bitmaps never differ in more places than the sets do, so the join drops
   nearly all pairs that are not links and never one that is.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.llm.links import confirmed_links, groups, shingle_sets
from basketlab.llm.tables import any_columns, saved
from basketlab.llm.textbatch import Slice, constants, map_texts

BAND = 5
BANDS = 32
REGISTERS = BAND * BANDS
BASE = 1.1
RATE = 20.0
ODD_LONGS = 16
LEAST_ESTIMATE = 0.55
_FACTORS = (constants(REGISTERS, 31) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (constants(REGISTERS, 32) >> np.uint64(32)).astype(np.uint32)


def registers(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """One row of register values (0 to 255) for each of n texts, from their sorted shingles."""
    out = np.zeros((n, REGISTERS), np.uint8)
    if len(rows):
        begins = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        x = (hashes >> np.uint64(20)).astype(np.uint32)
        least = np.empty((REGISTERS, len(begins)), np.uint32)
        for k in range(REGISTERS):
            np.minimum.reduceat(x * _FACTORS[k] + _OFFSETS[k], begins, out=least[k])
        waits = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
        out[rows[begins]] = np.clip(np.floor(1 - np.log(waits) / np.log(BASE)), 0, 255).T
    return out


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sketches, given the set sizes."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    tried = most[:, None] * np.linspace(0, 1, 101)[None]

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(share - (1 - share) * tried), chance(1 - share - share * tried)
    fit = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(np.maximum(1 - up - down, 1e-12))
    return tried[np.arange(len(a)), fit.argmax(axis=1)]


def _sketch_slice(piece: Slice) -> dict[str, object]:
    rows, hashes, size, named = shingle_sets(piece)
    cells = rows * (64 * ODD_LONGS) + (hashes & np.uint64(64 * ODD_LONGS - 1)).astype(np.int64)
    odd = (np.bincount(cells, minlength=piece.rows * 64 * ODD_LONGS) & 1).astype(np.uint8)
    longs = np.packbits(odd, bitorder="little").view(np.int64)
    starts = np.arange(0, len(longs) + 1, ODD_LONGS, dtype=np.int32)
    return {
        "n_shingles": size, "class": named,
        "sketch": [r.tobytes() for r in registers(rows, hashes, piece.rows)],
        "odd": pa.ListArray.from_arrays(pa.array(starts), pa.array(longs)),
    }


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Add a document of each class and drop pairs whose sketches speak against a link."""
    left, right = (
        classes.select(F.col("class").alias(k), F.col("doc_id").alias(f"id_{k}"), F.col("n_shingles").alias(f"n_{k}"), F.col("sketch").alias(f"sketch_{k}"))
        for k in "ab"
    )

    def estimate(batches):
        for batch in batches:
            t = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            a, b = (np.frombuffer(b"".join(t[f"sketch_{k}"].to_pylist()), np.uint8).reshape(-1, REGISTERS) for k in "ab")
            for at in range(0, max(1, len(a)), 4096):
                part = slice(at, at + 4096)
                n_a, n_b = (t[f"n_{k}"].to_numpy()[part] for k in "ab")
                keep = pa.array(estimated_similarity(a[part], b[part], n_a, n_b) >= LEAST_ESTIMATE)
                yield pa.RecordBatch.from_arrays([t[n].slice(at, 4096).filter(keep) for n in ("a", "b", "id_a", "id_b")], ["a", "b", "id_a", "id_b"])

    both = pairs.join(left, "a").join(right, "b").where("7 * least(n_a, n_b) >= 5 * greatest(n_a, n_b)")
    return both.mapInArrow(estimate, "a BIGINT, b BIGINT, id_a BIGINT, id_b BIGINT")


def _split_buckets(bands: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs from buckets that hold several groups, one of them outside the group of the bucket's head."""
    placed = bands.join(found.select(F.col("node").alias("class"), "root"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    mixed = (
        placed.groupBy("bucket").agg(F.min_by("root", "class").alias("head_root"), F.min("root").alias("low"), F.max("root").alias("high"))
        .where("low < high").select("bucket", "head_root")
    )
    members = placed.join(mixed, "bucket").join(classes.select("class", "n_shingles", "odd"), "class")
    outside = members.where("root != head_root")
    left, right = (df.select("bucket", *[F.col(c).alias(f"{c}_{k}") for c in ("class", "root", "n_shingles", "odd")], *([F.col("head_root")] if k == "b" else []))
                   for df, k in ((outside, "a"), (members, "b")))
    differ = reduce(lambda x, y: x + y, [F.bit_count(F.get("odd_a", F.lit(i)).bitwiseXOR(F.get("odd_b", F.lit(i)))) for i in range(ODD_LONGS)])
    # Sets with this similarity differ in at most a seventh of their summed sizes.
    may_link = (F.col("root_a") != F.col("root_b")) & (differ * 7 <= F.col("n_shingles_a") + F.col("n_shingles_b"))
    once = (F.col("root_b") == F.col("head_root")) | (F.col("class_a") < F.col("class_b"))
    pairs = left.withColumnRenamed("bucket", "bucket_a").join(right, (F.col("bucket_a") == F.col("bucket")) & may_link & once)
    return pairs.select(F.least("class_a", "class_b").alias("a"), F.greatest("class_a", "class_b").alias("b")).distinct()


def find_near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, ``kept``
    marks that document. Texts without words are linked with nothing. Rows without
    an id are compared with nothing and kept, with a NULL component. Repeated rows
    are copies of each other; they share their id, so all of them are marked.
    """
    sketches = saved(map_texts(docs.select("doc_id", "text"), _sketch_slice, "n_shingles BIGINT, class BIGINT, sketch BINARY, odd ARRAY<BIGINT>"), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    first = usable.groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    classes = saved(usable.join(first, ["class", "doc_id"]).dropDuplicates(["class"]), "text_classes")
    keys = F.array(*[F.xxhash64(F.substring("sketch", 1 + BAND * k, BAND), F.lit(k)) for k in range(BANDS)])
    every = classes.select("class", F.explode(keys).alias("bucket"))
    shared = every.groupBy("bucket").agg(F.min("class").alias("head"), F.max("class").alias("last")).where("head < last").select("bucket", "head")
    bands = saved(every.join(shared, "bucket"), "buckets")
    stars = bands.where("class > head").select(F.col("head").alias("a"), F.col("class").alias("b")).distinct()
    links = saved(confirmed_links(docs, _likely(stars, classes)).select("a", "b"), "confirmed")
    found = groups(links)
    more = confirmed_links(docs, _likely(_split_buckets(bands.select("class", "bucket"), classes, found), classes)).select("a", "b")
    found = groups(found.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    rooted = first.join(found.select(F.col("node").alias("class"), "root"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    component = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = saved(rooted.join(component, "root").select("class", "component_id"), "components")
    result = sketches.select("doc_id", "n_shingles", "class").join(named, "class", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


@any_columns
def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: one document of each group stays, with all its columns."""
    found = saved(find_near_copies(docs), "near_copies")
    gone = found.where("not kept").select("doc_id").distinct()
    rest = docs.join(gone, "doc_id", "left_anti")
    twice = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if twice.isEmpty():
        return rest
    # Rows that share an id: one of them stays.
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64(*docs.columns))
    single = rest.join(twice, "doc_id", "left_semi").withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")
    return rest.join(twice, "doc_id", "left_anti").unionByName(single).select(docs.columns)
