"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors become whole numbers and are cut into equal parts; each part position has a
codebook of up to 256 entries, improved in rounds. Between rounds the parts live in a
table dealt by (position, entry, salt): the members of an entry lie together, and salts
spread an entry with very many members over many tasks. In a round the tasks add up
the members they hold, which gives the entries' new means, and then look for each
member's nearest new entry. Members that keep their entry stay where they are; only those
that change it are shuffled to the tasks of their new one.

All sums and distances are exact, so results depend on neither the order of rows nor
the number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.tables import saved

SCALE = 1024
#: Larger whole numbers are cut off here, so that sums of squares fit into 64 bits.
_LARGEST = 1 << 25
_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Codebooks:
    """``entries[p]`` holds the entries of part position p, one per row."""

    entries: tuple[np.ndarray, ...]

    @property
    def borders(self) -> list[int]:
        """Where each part begins in a vector, and the vector's length."""
        return [0, *np.cumsum([e.shape[1] for e in self.entries]).tolist()]

    def sha256(self) -> str:
        """Digest of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(str(x) for e in self.entries for x in e.ravel().tolist()).encode()).hexdigest()

    def nearest(self, position: int, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equally near ones, and its squared distance."""
        entries = self.entries[position]
        largest = max(np.abs(entries).max(initial=0), np.abs(parts).max(initial=0))
        # Floating point is faster and still exact while all sums stay below 2^53.
        kind = np.float64 if 4 * int(largest) ** 2 * max(1, entries.shape[1]) < 1 << 53 else np.int64
        entries = entries.astype(kind)
        lengths = (entries * entries).sum(axis=1)
        found, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for at in range(0, len(parts), _BLOCK_ROWS):
            block = parts[at : at + _BLOCK_ROWS].astype(kind)
            apart = lengths - 2 * (block @ entries.T)
            best = apart.argmin(axis=1)
            found[at : at + len(block)] = best
            distance[at : at + len(block)] = apart[np.arange(len(block)), best] + (block * block).sum(axis=1)
        return found, distance


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, x) with whole-number components, without the vectors that cannot be coded.

    Left out are NULL and empty vectors, those with a NULL or non-finite component, and
    those that are not as long as most vectors are.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").where((F.size("embedding") > 0) & usable)
    lengths = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).head()
    number = lambda x: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.floor(x.cast("double") * SCALE))).cast("int")
    return kept.where(F.size("embedding") == (lengths.n if lengths else 0)).select(
        "vec_id", "label", F.transform("embedding", number).alias("x")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _assigned(members: DataFrame, books: Codebooks) -> DataFrame:
    """Members with their nearest entry, and whether that is another one than before."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, before = batch["position"].to_numpy(), batch["entry"].to_numpy()
            entry = before.copy()
            for p in np.unique(position).tolist():
                rows = np.flatnonzero(position == p)
                entry[rows] = books.nearest(p, _matrix(batch["x"].take(pa.array(rows))))[0]
            yield pa.RecordBatch.from_arrays(
                [batch["position"], pa.array(entry), batch["salt"], batch["x"], pa.array(entry != before)],
                ["position", "entry", "salt", "x", "moves"],
            )

    return members.mapInArrow(assign, "position INT, entry BIGINT, salt INT, x ARRAY<INT>, moves BOOLEAN")


def _settled(assigned: DataFrame) -> DataFrame:
    """The table of members for the next round: only those that move are shuffled."""
    moving = assigned.where("moves").repartition("position", "entry", "salt")
    return saved(assigned.where("not moves").unionByName(moving).drop("moves"), "vector_parts")


def _updated(members: DataFrame, books: Codebooks) -> Codebooks:
    """Entries replaced by the rounded-down means of their members; entries without members stay.

    What reaches the driver is one row per entry, whatever the number of vectors.
    """
    widest = max(e.shape[1] for e in books.entries)
    sums = [F.sum(F.get("x", F.lit(i))).alias(f"s{i}") for i in range(widest)]
    entries = [e.copy() for e in books.entries]
    for position, entry, count, *total in members.groupBy("position", "entry").agg(F.count("*"), *sums).collect():
        width = entries[position].shape[1]
        entries[position][entry] = [s // count for s in total[:width]]
    return Codebooks(tuple(entries))


def fit(whole: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks for the vectors of ``whole_vectors``; None if there are none.

    They start as the parts of the ``size`` vectors with the smallest ids. If the
    length is no multiple of ``parts``, parts differ by one component.
    """
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "x").limit(size).select("x").collect()
    if not first:
        return None
    start = np.array([row.x for row in first], np.int64)
    borders = [p * start.shape[1] // parts for p in range(parts + 1)]
    books = Codebooks(tuple(start[:, a:b] for a, b in zip(borders, borders[1:])))

    salts = int(whole.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = F.array(*[F.slice("x", a + 1, b - a) for a, b in zip(borders, borders[1:])])
    members = whole.select(F.pmod(F.xxhash64("vec_id", "x"), F.lit(salts)).cast("int").alias("salt"), F.posexplode(pieces).alias("position", "x"))
    members = members.select("position", F.lit(-1).cast("long").alias("entry"), "salt", "x")
    for _ in range(rounds):
        members = _settled(_assigned(members, books))
        books = _updated(members, books)
    return books


def encode(whole: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, label, code, error): two hex digits per part, and the squared distance to the coded vector."""
    borders = books.borders

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"]) if len(batch) else np.zeros((0, borders[-1]), np.int64)
            found = [books.nearest(p, x[:, a:b]) for p, (a, b) in enumerate(zip(borders, borders[1:]))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in whole.schema.fields}
    return whole.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code STRING, error BIGINT")


def code_report(vectors: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of every vector that can be coded.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are not read.
    ``label_error`` adds up the errors of all vectors with the same label, NULL being
    one. Repeated rows and NULL ids are coded row by row; a table without usable
    vectors gives no rows.
    """
    whole = whole_vectors(vectors)
    books = fit(whole)
    if books is None:
        empty = whole.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty.withColumn("label_error", F.col("error")).withColumn("codebooks_sha256", F.lit("")).limit(0)
    coded = saved(encode(whole, books), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
