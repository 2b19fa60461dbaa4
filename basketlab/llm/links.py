"""Links between texts that share most of their shingles, and the groups they form.

Texts with the same set of shingles are one *text class*, named by a hash of the
set, so any number of copies takes part in comparisons once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.tables import saved
from basketlab.llm.textbatch import SPACED, distinct, mix, shingles, slices, words_of

_PAIR_BYTES = 1 << 18


def shingle_sets(piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash) of each text's distinct shingles, and each text's set size and class."""
    rows, hashes = distinct(*shingles(words_of(piece, SPACED)))
    size = np.bincount(rows, minlength=piece.rows)
    ends = np.cumsum(size)
    total = np.zeros(len(rows) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(1)), out=total[1:])
    named = mix((total[ends] - total[ends - size]) ^ size.astype(np.uint64)).view(np.int64)
    return rows, hashes, size.astype(np.int64), named


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, left, right = (batch.column(k) for k in range(4))
        for piece in slices(left, _PAIR_BYTES):
            at, n = piece.first_row, piece.rows
            begin = 0
            keys, sizes, names = [], [], []
            rows, hashes, size, name = shingle_sets(piece)
            keys.append((rows.astype(np.uint64) << np.uint64(52)) | hashes)
            sizes.append(size), names.append(name)
            parts = []
            for other in slices(right.slice(at, n), _PAIR_BYTES):
                rows, hashes, size, name = shingle_sets(other)
                parts.append((((rows + begin).astype(np.uint64) << np.uint64(52)) | hashes, size, name))
                begin += other.rows
            keys.append(np.concatenate([p[0] for p in parts]))
            sizes.append(np.concatenate([p[1] for p in parts]))
            names.append(np.concatenate([p[2] for p in parts]))
            both = np.intersect1d(*keys, assume_unique=True)
            common = np.bincount((both >> np.uint64(52)).astype(np.int64), minlength=n)
            wanted_a, wanted_b = a.slice(at, n).to_numpy(), b.slice(at, n).to_numpy()
            right_texts = (names[0] == wanted_a) & (names[1] == wanted_b)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v[right_texts]) for v in (wanted_a, wanted_b, common, sizes[0] + sizes[1] - common)], ["a", "b", "common", "together"]
            )


def confirmed_links(docs: DataFrame, pairs: DataFrame, percent: int = 75) -> DataFrame:
    """(a, b, common, together) for the pairs whose shingle sets share at least ``percent`` of their union.

    ``pairs`` names two text classes ``a`` and ``b`` and, as ``id_a`` and ``id_b``,
    a document of each. Their whole texts are compared. Should several rows of
    ``docs`` have such an id, only those of the wanted class count.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    left = docs.select(F.col("doc_id").alias("id_a"), text.alias("text_a"))
    right = docs.select(F.col("doc_id").alias("id_b"), text.alias("text_b"))
    compared = (
        pairs.join(left, "id_a").join(right, "id_b").select("a", "b", "text_a", "text_b")
        .mapInArrow(_shared, "a BIGINT, b BIGINT, common BIGINT, together BIGINT")
    )
    return compared.where(F.col("common") * 100 >= F.col("together") * percent).distinct()


def _finished(edges: DataFrame) -> bool:
    """Whether every node hangs directly below one root."""
    roles = edges.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above"))
    )
    twice = roles.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return twice.where("below > 1 or (below = 1 and above = 1)").isEmpty()


def groups(links: DataFrame) -> DataFrame:
    """(node, root) of every node that has a link and is not the smallest of its group; root is the smallest.

    Links ``a``, ``b`` are redrawn until each group is a star: all larger
    neighbours of a node move to its smallest neighbour, then a node and its
    smaller neighbours do. Both steps keep the groups and need few rounds even for long
    chains. Every round is a table in the shared folder.
    """
    edges = saved(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links"
    )
    while not _finished(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
        moved = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = moved.groupBy("u").agg(F.min("v").alias("low"))
        again = moved.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v")
        edges = saved(again.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
