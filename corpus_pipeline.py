"""Turns a table of raw documents into a training mix, in five stages.

1. Toxic documents go.
2. Of each group of near copies one document stays.
3. Documents that hold an item of the benchmark go.
4. Personal data is replaced by marks such as ``[EMAIL]``.
5. Sources are mixed to their target weights; a document may appear up to twice.

Each stage takes the documents that the stage before it kept and returns rows
with the columns of the input. ``run`` writes every stage's result as Parquet to the
session's shared folder and starts the next one from there, so a failure never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import benchmark_leaks, mixing, near_copies, personal_data, toxicity
from basketlab.llm.tables import documents, saved, training_texts


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learn from the labelled documents in ``docs`` and keep those that are not toxic."""
    training = training_texts(docs, documents(spark, folder, "labels"), "toxic", F.lit(True), toxicity.TRAINING_ROWS)
    return toxicity.drop_toxic(docs, toxicity.fit(training))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without any item of the table ``benchmark``."""
    return benchmark_leaks.drop_leaks(docs, documents(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in all texts."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
