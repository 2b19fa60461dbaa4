"""Streaming views of the query log: hourly run health and benchmark scores.

Both read the log as a file stream and count each run_id once: every
micro-batch adds its new runs, cut down to what the figures need, as a
committed part (see ``parts``), so a restart neither loses nor repeats a run.
No watermark drops late rows: a run logged days after it started still lands
in its own start hour, and that window's row is revised. After each
micro-batch the figures over all parts (one row per hour window or benchmark
category) are published as a new snapshot of a table, so readers always see a
complete result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.audit import with_policy, with_sql
from basketlab.operators.evaluation import category_counts, finish_category_report, score_columns
from basketlab.sources.store import TableStore
from basketlab.streaming.parts import add_part, published

RUNS = "runs"
# Log rows with their raw replies are long: fewer of them share a task.
REPLIES_PER_TASK = 100_000


def hourly_run_health(runs: DataFrame) -> DataFrame:
    """(window_start, runs, errors, avg_latency_sec) per UTC hour of started_at, each run_id once."""
    return _by_hour(runs.dropDuplicates(["run_id"]))


def _by_hour(once: DataFrame) -> DataFrame:
    return (
        once.groupBy(F.window("started_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count("error").alias("errors"),
            F.avg("latency_sec").alias("avg_latency_sec"),
        )
        .select(F.col("w.start").alias("window_start"), "runs", "errors", "avg_latency_sec")
    )


def run_snapshot_stream(runs: DataFrame, store: TableStore, table: str, checkpoint: str,
                        add: Callable[[DataFrame, int], None], figures: Callable[[DataFrame], DataFrame],
                        available_now: bool = True):
    """Run a stream that adds each micro-batch's new runs with ``add`` and publishes ``figures`` of all runs as ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        add(batch, batch_id)
        store.write(table, figures(published(store, RUNS)).coalesce(1))

    writer = runs.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_query_log_monitor(spark: SparkSession, runs_stream: DataFrame, root: str) -> DataFrame:
    """Keep ``<root>`` hourly run health current from a stream of log rows; returns the latest snapshot."""
    store = TableStore(spark, root)

    def add(batch: DataFrame, batch_id: int) -> None:
        add_part(store, RUNS, batch_id, batch, ["run_id"])

    # Whether a run failed is enough; its message is not kept.
    failed = F.when(F.col("error").isNotNull(), True).alias("error")
    runs = runs_stream.select("run_id", "started_at", failed, "latency_sec")
    run_snapshot_stream(runs, store, "hourly_health", f"{root}/_checkpoint", add, _by_hour).awaitTermination()
    return store.read("hourly_health")


def stream_eval_scores(spark: SparkSession, runs_stream: DataFrame, cases: DataFrame, root: str) -> DataFrame:
    """Keep per-category benchmark scores current from a stream of log rows; returns the latest snapshot."""
    store = TableStore(spark, root)

    def scored(runs: DataFrame) -> DataFrame:
        return score_columns(with_policy(with_sql(runs)), cases)

    def add(batch: DataFrame, batch_id: int) -> None:
        add_part(store, RUNS, batch_id, batch, ["run_id"], scored, REPLIES_PER_TASK)

    def report(runs: DataFrame) -> DataFrame:
        return finish_category_report(category_counts(runs))

    run_snapshot_stream(runs_stream, store, "category_scores", f"{root}/_checkpoint", add, report).awaitTermination()
    return store.read("category_scores")
