"""Session helpers: where jobs may write, and a session for local use."""

from __future__ import annotations

import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write to when they publish tables or cut lineage.

    That is the folder the cluster names in ``spark.checkpoint.dir``, or without
    one the session's warehouse folder, which all executors reach as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return str(path or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/basketlab/{job}/run-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "basketlab", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for trying the library on one machine."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if checkpoint_dir and not SparkConf().contains("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
