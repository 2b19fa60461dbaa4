"""Warehouse profiles: the headline figures and rankings that ground a question."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions import half_up_mean, half_up_ratio, top_k
from basketlab.operators.kpis import aisles_per_order, basket_sizes
from basketlab.operators.patterns import nutrition_by_name, lines_per_name_key
from basketlab.operators.warehouse import Warehouse


def kpi_snapshot(wh: Warehouse) -> DataFrame:
    """One row of headline figures.

    The orders and lines are each aggregated once: one pass over the orders,
    one per-basket pass over the lines that yields basket size and distinct
    aisles together, then single-row results are put side by side.
    """
    orders = wh.orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        half_up_mean("days_since_prior_order").alias("avg_days_between_orders"),
        F.count_distinct("user_id").alias("total_unique_users"),
    )
    lines = wh.prior_with_products().select("order_id", "reordered", "aisle_id")
    baskets = wh.dealt_by(lines, "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("reordered").alias("_reordered"),
        F.count_distinct("aisle_id").alias("_aisles"),
    ).agg(
        half_up_mean("_items").alias("avg_basket_size"),
        half_up_ratio(F.sum("_reordered"), F.sum("_items"), 2, 100).alias("reorder_rate_pct"),
        half_up_mean("_aisles").alias("avg_basket_diversity_aisles"),
    )
    products = wh.products.agg(F.count(F.lit(1)).alias("total_products"))
    return orders.crossJoin(baskets).crossJoin(products).select(
        "total_orders", "avg_basket_size", "reorder_rate_pct", "avg_days_between_orders",
        "total_unique_users", "total_products", "avg_basket_diversity_aisles",
    )


def product_profile(wh: Warehouse, k: int | None = 20) -> DataFrame:
    per_product = wh.lines_by_product(F.count(F.lit(1)).alias("_n"), F.sum("reordered").alias("_r"))
    groups = (
        wh.with_department(wh.with_aisle(per_product))
        .groupBy("product_name", "aisle", "department")
        .agg(F.sum("_n").alias("times_ordered"), F.sum("_r").alias("_r"))
        .withColumn("reorder_pct", half_up_ratio("_r", "times_ordered", 1, 100))
        .drop("_r")
    )
    return top_k(
        groups.select("product_name", "aisle", "department", "times_ordered", "reorder_pct"),
        k, [F.desc("times_ordered"), F.asc("product_name"), F.asc("aisle"), F.asc("department")],
    )


# Question words that never name a product.
KEYWORD_STOP_WORDS = (
    "what", "which", "show", "give", "list", "that", "with", "from", "have", "been",
    "most", "more", "ordered", "order", "product", "products",
)


def question_words(questions: DataFrame, min_len: int = 4) -> DataFrame:
    """(question, word_pos, word): runs of ``min_len``+ word characters, numbered from 1.

    Stop words are dropped after numbering, so positions keep their gaps.
    """
    pattern = rf"(?U)\w{{{min_len},}}"
    words = questions.select(
        "question",
        F.posexplode(F.regexp_extract_all(F.lower("question"), F.lit(pattern), 0)).alias("_p", "word"),
    )
    return words.select("question", (F.col("_p") + 1).alias("word_pos"), "word").where(
        ~F.col("word").isin(*KEYWORD_STOP_WORDS)
    )


def product_keyword_lookup(wh: Warehouse, questions: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` product names containing each content word of each question.

    All words are looked up in one join: the distinct words (a small table)
    are matched against per-name totals by substring, ranked per word, and the
    ranking is joined back to every (question, position) using that word.
    """
    per_name = (
        wh.lines_by_product(F.count(F.lit(1)).alias("_n"), F.sum("reordered").alias("_r"))
        .groupBy("product_name").agg(F.sum("_n").alias("times_ordered"), F.sum("_r").alias("_r"))
        .withColumn("reorder_pct", half_up_ratio("_r", "times_ordered", 1, 100))
        .withColumn("_lname", F.lower("product_name"))
    )
    positions = question_words(questions.select("question").distinct())
    words = positions.select("word").distinct()
    matches = words.join(per_name, F.col("_lname").contains(F.col("word")))
    best = Window.partitionBy("word").orderBy(F.desc("times_ordered"), F.asc("product_name"))
    ranked = matches.withColumn("_rk", F.row_number().over(best)).where(F.col("_rk") <= k)
    return positions.join(ranked, "word").select(
        "question", "word_pos", "word", "product_name", "times_ordered", "reorder_pct"
    )


def department_profile(wh: Warehouse) -> DataFrame:
    """Per department: distinct orders containing it and the reorder share of its lines."""
    lines = wh.with_department(wh.prior_with_products())
    per_order = lines.groupBy("department", "order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("reordered").alias("_r")
    )
    return (
        per_order.groupBy("department").agg(
            F.count(F.lit(1)).alias("order_count"), F.sum("_n").alias("_n"), F.sum("_r").alias("_r")
        )
        .select("department", "order_count", half_up_ratio("_r", "_n", 1, 100).alias("reorder_pct"))
        .orderBy(F.desc("order_count"), "department")
    )


def nutrition_grade_distribution(product_enriched: DataFrame) -> DataFrame:
    return (
        product_enriched.where(F.col("nutrition_grade_fr").isNotNull())
        .groupBy("nutrition_grade_fr").agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy("nutrition_grade_fr")
    )


def nutrition_profile(wh: Warehouse, k: int | None = 15, grades=("a", "b")) -> DataFrame:
    """Most ordered good-grade names with protein and energy rounded to 1 place.

    Groups on the unrounded values, so two rows may print alike.
    """
    keys = ["product_name", "nutrition_grade_fr", "proteins_100g", "energy_100g"]
    pairs = lines_per_name_key(wh).join(nutrition_by_name(wh.product_enriched, grades), "_lname")
    groups = pairs.groupBy(*keys).agg(F.sum("_lines").alias("times_ordered"))
    ranked = top_k(groups, k, [F.desc("times_ordered")] + [F.asc_nulls_first(c) for c in keys])
    return ranked.select(
        "product_name", "nutrition_grade_fr",
        F.round("proteins_100g", 1).alias("protein"), F.round("energy_100g", 1).alias("energy"),
        "times_ordered",
    )
