"""Continuous loading of arriving prior basket lines.

Each (order_id, product_id) line is written once however often it arrives:
every micro-batch adds a committed part to the line table (or to the
quarantine, for reorder flags other than 0 and 1) with the lines that no
earlier part holds. A copy arriving in a later batch, or after a restart, is
recognised by the lines already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.warehouse import LINE_COLUMNS
from basketlab.sources.store import TableStore
from basketlab.streaming.parts import add_part, published

__all__ = ["LINES", "QUARANTINE", "ingest_prior_lines", "published"]

LINES = "lines"
QUARANTINE = "quarantine"


def _write_batch(store: TableStore):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A corrected line that follows a bad one with the same key is not a repeat.
        valid = F.coalesce(F.col("reordered").isin(0, 1), F.lit(False))
        for table, rows in ((LINES, batch.where(valid)), (QUARANTINE, batch.where(~valid))):
            add_part(store, table, batch_id, rows, ["order_id", "product_id"])
    return write


def ingest_prior_lines(spark: SparkSession, lines_stream: DataFrame, root: str, available_now: bool = True):
    """Start the ingest of a stream of line rows into the table folder ``root``."""
    store = TableStore(spark, root)
    writer = (
        lines_stream.select(*LINE_COLUMNS).writeStream.outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(_write_batch(store))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
