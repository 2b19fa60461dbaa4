"""Streaming jobs run to completion over the tables in a folder.

Each runs its stream with an available-now trigger (process what has
arrived, then stop) against a checkpoint in a fixed folder for that input,
so running the job again resumes from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.plans.loading import stable_root
from basketlab.sources.store import TableStore
from basketlab.sources.streams import read_stream
from basketlab.sources.tables import read_table
from basketlab.streaming import ingest, monitors


def stream_query_log_monitor(spark: SparkSession, folder: str) -> DataFrame:
    root = stable_root(spark, "run_log_health", folder)
    return monitors.stream_query_log_monitor(spark, read_stream(spark, folder, "query_runs"), root)


def stream_eval_scores(spark: SparkSession, folder: str) -> DataFrame:
    root = stable_root(spark, "run_log_scores", folder)
    return monitors.stream_eval_scores(
        spark, read_stream(spark, folder, "query_runs"), read_table(spark, folder, "eval_cases"), root
    )


def stream_prior_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = stable_root(spark, "prior_lines", folder)
    ingest.ingest_prior_lines(spark, read_stream(spark, folder, "order_products_prior"), root).awaitTermination()
    return ingest.published(TableStore(spark, root), ingest.LINES)
