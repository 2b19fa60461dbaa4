"""Tables that a stream fills part by part, each key once over all parts.

A micro-batch is published as one committed part, named by its batch id. The
parts are also the record of what has arrived: rows of a new batch are grouped
by key together with the earlier parts, and those already there are left out.
So the memory a stream needs does not grow with the keys it has seen, and a
batch that Spark replays after a stop finds its part committed and writes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.warehouse import LINES_PER_TASK, line_tasks
from basketlab.sources.store import TableStore


def _part(table: str, batch_id: int) -> str:
    return f"{table}_batch_{batch_id:012d}"


def published(store: TableStore, table: str, before: int | None = None) -> DataFrame | None:
    """Union of the committed parts of ``table``, or of those of batches earlier than ``before``."""
    end = f"{table}_batch_~" if before is None else _part(table, before)
    paths = [p for t, (p, _) in sorted(store.committed().items()) if t.startswith(f"{table}_batch_") and t < end]
    return store.spark.read.parquet(*paths) if paths else None


def add_part(store: TableStore, table: str, batch_id: int, rows: DataFrame, keys: list[str],
             finish: Callable[[DataFrame], DataFrame] | None = None, rows_per_task: int = LINES_PER_TASK) -> None:
    """Publish the rows of a micro-batch whose ``keys`` no earlier part of ``table`` holds, each key once.

    ``finish`` makes the stored columns (the keys among them) from the new rows.
    Only earlier rows within the batch's range of the first key are read, which
    is a small share of them when keys ascend as they arrive.
    """
    if store.has(_part(table, batch_id)):
        return
    columns = rows.columns
    rows, earlier = rows.withColumn("_seen", F.lit(False)), published(store, table, before=batch_id)
    if earlier is not None:
        least, most = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
        near = earlier.where(F.col(keys[0]).between(least, most) | F.col(keys[0]).isNull())
        rows = rows.unionByName(near.select(*keys, F.lit(True).alias("_seen")), allowMissingColumns=True)
    dealt = rows.repartition(line_tasks(rows, rows_per_task), keys[0])
    new = dealt.groupBy(*keys).agg(
        F.max("_seen").alias("_seen"), *[F.first(c).alias(c) for c in columns if c not in keys]
    ).where(~F.col("_seen")).select(*columns)
    store.write(_part(table, batch_id), finish(new) if finish else new)
