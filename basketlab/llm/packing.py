"""Packing documents into training sequences of a fixed number of tokens.

A text becomes its token ids and an end mark. One that is longer than a sequence is
cut into full sequences; what is left over is its first piece. Full pieces are
sequences already. All others are packed by vector best fit: a sequence has room for
tokens, for documents and for attention cost (the sum of squared piece lengths), and
a piece, longest first, goes to the open sequence that can take it under every limit and
has the smallest weighted norm of room left afterwards.

Pieces are dealt by hash into groups of about ``GROUP_PIECES``, which are packed
side by side. Groups stay that size however many documents there are, and each leaves
only its last sequences partly empty.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.tables import saved
from basketlab.llm.textbatch import Slice, map_texts
from basketlab.llm.tokens import text_encoder

GROUP_PIECES = 8192
_PIECE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


@dataclass(frozen=True)
class Room:
    """What one sequence can hold, and how much each kind of room left weighs.

    Without a limit on documents or attention cost only tokens bind: no sequence has more
    documents than tokens, nor a higher cost than one document that fills it.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def capacity(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)

    def longest(self) -> int:
        """The longest piece that fits into an empty sequence."""
        return min(self.tokens, int(self.capacity()[2] ** 0.5))


def best_fit(lengths: np.ndarray, room: Room) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; sequences are numbered from 0."""
    capacity = room.capacity()
    weights = np.array(room.weights) / capacity.astype(float) ** 2
    left = np.tile(capacity, (len(lengths), 1))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        need = np.array([length, 1, length * length])
        after = left[:opened] - need
        able = np.flatnonzero((after >= 0).all(axis=1))
        if len(able):
            chosen = int(able[(after[able].astype(float) ** 2 @ weights).argmin()])
        else:
            chosen, opened = opened, opened + 1
        sequence[piece], offset[piece] = chosen, room.tokens - left[chosen, 0]
        left[chosen] -= need
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, longest: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each text's ids and end mark, cut if longer than ``longest``."""

    def cut(part: Slice) -> dict[str, object]:
        data, offsets = part.data.tobytes(), part.offsets.tolist()
        texts = [data[a:b].decode() for a, b in zip(offsets, offsets[1:])]
        end = np.array([end_id], "<u4").tobytes()
        rows = []
        for ids in text_encoder(tokenizer_json).encode(texts):
            ids += end
            n = len(ids) // 4
            borders = [0, *range(n % longest or longest, n + 1, longest)]
            rows.append([
                {"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])} for a, b in zip(borders, borders[1:])
            ])
        return {"pieces": pa.array(rows, pa.list_(_PIECE))}

    cut_texts = map_texts(
        docs.select("doc_id", "text"), cut, "pieces ARRAY<STRUCT<start: BIGINT, length: BIGINT, ids_crc32: BIGINT>>", slice_bytes=1 << 20
    )
    return cut_texts.select("doc_id", F.posexplode("pieces").alias("piece", "at")).select("doc_id", "piece", "at.*")


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, room: Room = Room()) -> DataFrame:
    """Place every text of ``docs`` in sequences: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    ``tokenizer_json`` is the content of a tokenizer file. Pieces lie in their sequence
    from ``offset`` on, without gaps. NULL and empty texts are an end mark alone.
    Repeated rows and NULL ids are packed row by row; other columns are not read.
    """
    longest = room.longest()
    pieces = saved(
        token_pieces(docs, tokenizer_json, end_id, longest).withColumn("row", F.monotonically_increasing_id()), "token_pieces"
    )
    alone = F.col("length") == room.tokens
    groups = max(1, round(pieces.where(~alone).count() / GROUP_PIECES))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        sequence, offset = best_fit(group["length"].to_numpy(), room)
        # A sequence is named by the row of its first piece, which no other sequence holds.
        first = group["row"].to_numpy()[np.unique(sequence, return_index=True)[1]]
        return group.append_column("sequence_id", pa.array(first[sequence])).append_column("offset", pa.array(offset)).select(columns)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    full = pieces.where(alone).withColumn("sequence_id", F.col("row")).withColumn("offset", F.lit(0).cast("long")).select(columns)
    packed = (
        pieces.where(~alone).groupBy(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
        .applyInArrow(pack_group, full.schema)
    )
    return full.unionByName(packed)
