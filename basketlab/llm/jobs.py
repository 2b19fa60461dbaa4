"""Jobs over a folder of tables: each reads ``documents`` whole and returns one row per document
(or per finding), with each operator's production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import (
    benchmark_leaks, fingerprints, language, language_model, licenses, mixing, near_copies, packing, personal_data, quality, toxicity, vector_codes,
)
from basketlab.llm.tables import documents, remainder, training_texts


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at target weights takes from each document."""
    return mixing.mix_report(documents(spark, folder))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and digest of the basic kinds, and all spans."""
    return personal_data.personal_data_report(documents(spark, folder))


def score_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of each document; a third of the ids, by hash, is never learned from."""
    docs, labels = documents(spark, folder), documents(spark, folder, "labels")
    held_out = remainder(F.col("doc_id"), 3) == 1
    model = toxicity.fit(training_texts(docs, labels, "toxic", ~held_out, toxicity.TRAINING_ROWS))
    return toxicity.score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages"
    )


def label_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a quarter of the ids, by hash, is never learned from."""
    docs = documents(spark, folder)
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = language.fit(docs, ~held_out)
    return language.label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def score_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of each document; a fifth of the ids, by hash, is never learned from."""
    docs, labels = documents(spark, folder), documents(spark, folder, "labels")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = quality.fit(training_texts(docs, labels, "quality", ~held_out, quality.TRAINING_ROWS))
    return quality.score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and how it changes when half of the text is replaced."""
    return fingerprints.edit_report(documents(spark, folder))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.license_report(documents(spark, folder))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of each document, named by its smallest id."""
    return near_copies.find_near_copies(documents(spark, folder))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document; a fifth of the ids, by hash, is never learned from."""
    held_out = remainder(F.col("doc_id"), 5) == 1
    return language_model.score_documents(documents(spark, folder), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in documents, with the number of edited words and the place."""
    return benchmark_leaks.find_leaks(documents(spark, folder), documents(spark, folder, "benchmark"))


def code_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of each vector of the table ``embeddings``, with its error."""
    return vector_codes.code_report(documents(spark, folder, "embeddings"))


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Place of every document in training sequences of 1,024 tokens.

    ``tokenizer`` is a tokenizer file, by default ``byte_bpe_50k.json`` in the folder
    that the environment variable TOKENIZER_DIR names. Only the driver reads it.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return packing.pack(documents(spark, folder), file.read(), end_id)
