"""Reading inputs, keeping intermediate tables and choosing training rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the session's shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation,
    and Spark knows the table's size when it chooses how to join it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def any_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a function that returns rows of its first table with the same columns take columns of any name.

    Columns that operators read keep their names. All others get plain names while the
    function runs, so none clashes with its own columns or needs quoting.
    """

    @wraps(operator)
    def run(docs: DataFrame, *rest, **options) -> DataFrame:
        plain = [c if c in ("doc_id", "text", "source", "n_chars") else f"column_{i}" for i, c in enumerate(docs.columns)]
        return operator(docs.toDF(*plain), *rest, **options).toDF(*docs.columns)

    return run


def remainder(doc_id: Column, parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``parts`` (a NULL id counts as '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts


def training_texts(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents, the same ones in every run.

    ``labels`` holds ``doc_id`` and the 0/1 column ``label``; ``allowed`` is a
    condition on ``doc_id``. Documents are chosen by a hash of their id. An id
    that is labelled twice counts as 1 if any of its labels is 1. The chosen ids are
    never more than ``limit``, so they are sent to the texts and no text is shuffled.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & allowed)
        .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
