"""Answers to the benchmark's plain-language questions that have no stored SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions import half_up_ratio, top_k
from basketlab.operators.kpis import basket_sizes, top_departments, top_products
from basketlab.operators.warehouse import Warehouse


def weekend_vs_weekday(wh: Warehouse, weekend: Sequence[int] = (0, 6)) -> DataFrame:
    day_type = F.when(F.col("order_dow").isin(*weekend), "weekend").otherwise("weekday")
    return (
        wh.orders.groupBy(day_type.alias("day_type"))
        .agg(F.count(F.lit(1)).alias("order_volume")).orderBy("day_type")
    )


def orders_in_slot(wh: Warehouse, days: Sequence[int] | None = (0, 6),
                   hours: tuple[int, int] | None = (8, 11)) -> DataFrame:
    """Orders on the given days within an inclusive hour range; None means no restriction."""
    cond = F.lit(True)
    if days is not None:
        cond = cond & F.col("order_dow").isin(*days)
    if hours is not None:
        cond = cond & F.col("order_hour_of_day").between(*hours)
    return wh.orders.agg(F.count_if(cond).alias("order_count"))


def most_reordered_products(wh: Warehouse, k: int | None = 1) -> DataFrame:
    per_name = (
        wh.lines_by_product(F.sum("reordered").alias("_r"))
        .groupBy("product_name").agg(F.sum("_r").cast("long").alias("reorder_count"))
    )
    return top_k(per_name, k, [F.desc("reorder_count"), F.asc("product_name")])


def top_products_within(wh: Warehouse, department: str | None = "BAKERY", name: str | None = None,
                        k: int | None = 10) -> DataFrame:
    """top_products restricted to a department and/or one name, both ignoring case."""
    products = wh.with_department(wh.products)
    if department is not None:
        products = products.where(F.lower("department") == department.lower())
    if name is not None:
        products = products.where(F.lower("product_name") == name.lower())
    kept = products.select("product_id", "product_name")
    pairs = wh.prior_of_kept_orders.join(kept, "product_id").select("product_name", "order_id").distinct()
    counts = pairs.groupBy("product_name").agg(F.count(F.lit(1)).alias("times_ordered"))
    return top_k(counts, k, [F.desc("times_ordered"), F.asc("product_name")])


def product_reorder_ranking(wh: Warehouse, min_orders: int = 10000, ascending: bool = False,
                            k: int | None = 5) -> DataFrame:
    per_name = (
        wh.lines_by_product(F.count(F.lit(1)).alias("_n"), F.sum("reordered").alias("_r"))
        .groupBy("product_name").agg(F.sum("_n").alias("lines"), F.sum("_r").alias("_r"))
        .where(F.col("lines") > min_orders)
        .select("product_name", "lines", half_up_ratio("_r", "lines", 2, 100).alias("reorder_rate_pct"))
    )
    rate = F.asc("reorder_rate_pct") if ascending else F.desc("reorder_rate_pct")
    return top_k(per_name, k, [rate, F.asc("product_name")])


def user_frequency_stats(wh: Warehouse, high: int = 10, regular: int = 5) -> DataFrame:
    """Most orders by one user, share with more than ``high`` orders, and the mean
    gap over all orders of users with more than ``regular`` orders."""
    per_user = wh.orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("days_since_prior_order").alias("_gap_sum"),
        F.count("days_since_prior_order").alias("_gap_n"),
    )
    regular_user = F.col("_n") > regular
    gap_sum = F.sum(F.when(regular_user, F.col("_gap_sum")))
    gap_n = F.sum(F.when(regular_user, F.col("_gap_n")))
    return per_user.agg(
        F.max("_n").alias("max_orders"),
        (F.lit(100.0) * F.count_if(F.col("_n") > high) / F.count(F.lit(1))).alias("pct_high_frequency"),
        F.when(gap_n > 0, gap_sum / gap_n).alias("avg_days_between_orders"),
    )


def basket_line_stats(wh: Warehouse) -> DataFrame:
    per_order = wh.prior.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("add_to_cart_order").alias("_cart"),
        F.sum("reordered").alias("_r"),
    )
    return per_order.agg(
        F.max("_n").alias("max_basket_size"),
        (F.sum("_cart") / F.sum("_n")).alias("avg_add_to_cart"),
        (F.sum("_r") / F.sum("_n")).alias("reorder_fraction"),
    )


def reorder_by_aisle(wh: Warehouse, k: int | None = 1) -> DataFrame:
    per_product = wh.lines_by_product(F.count(F.lit(1)).alias("_n"), F.sum("reordered").alias("_r"))
    per_aisle = (
        wh.with_aisle(per_product).groupBy("aisle").agg(F.sum("_n").alias("_n"), F.sum("_r").alias("_r"))
        .select("aisle", half_up_ratio("_r", "_n", 2, 100).alias("reorder_rate_pct"))
    )
    return top_k(per_aisle, k, [F.desc("reorder_rate_pct"), F.asc("aisle")])


def first_vs_repeat_orders(wh: Warehouse) -> DataFrame:
    """First orders against repeat orders: all orders counted; basket size over orders with lines."""
    sizes = basket_sizes(wh)
    order_type = F.when(F.col("order_number") == 1, "first").otherwise("repeat")
    return (
        wh.orders.select("order_id", order_type.alias("order_type"))
        .join(sizes, "order_id", "left")
        .groupBy("order_type").agg(
            F.count(F.lit(1)).alias("order_count"),
            half_up_ratio(F.sum("items"), F.count("items"), 2).alias("avg_basket_size"),
        )
        .orderBy("order_type")
    )


def basket_size_by_hour(wh: Warehouse) -> DataFrame:
    per_order = wh.prior_detail.groupBy("order_id", "order_hour_of_day").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_order.groupBy(F.col("order_hour_of_day").alias("hour"))
        .agg(half_up_ratio(F.sum("_n"), F.count(F.lit(1)), 2).alias("avg_basket_size"))
        .orderBy(F.desc("avg_basket_size"), "hour")
    )


def product_reach_counts(wh: Warehouse) -> DataFrame:
    """(product_name, unique_users): exact distinct buyers per name."""
    pairs = wh.dealt_by(wh.prior_with_products().select("product_name", "user_id"), "user_id").distinct()
    return pairs.groupBy("product_name").agg(F.count(F.lit(1)).alias("unique_users"))


def product_reach(wh: Warehouse, k: int | None = 20) -> DataFrame:
    return top_k(product_reach_counts(wh), k, [F.desc("unique_users"), F.asc("product_name")])


def top_products_energy(wh: Warehouse, k: int | None = 20) -> DataFrame:
    """The top ``k`` names by distinct orders with their mean nutrition energy (NULL if none).

    Only nutrition rows of the ``k`` chosen names are averaged: the chosen
    names are a bounded table and are broadcast into a semi-join.
    """
    top = top_products(wh, k).withColumn("_lname", F.lower("product_name"))
    energy = (
        wh.product_enriched.withColumn("_lname", F.lower("product_name"))
        .join(F.broadcast(top.select("_lname")), "_lname", "left_semi")
        .groupBy("_lname").agg(F.avg("energy_100g").alias("avg_energy"))
    )
    return (
        top.join(energy, "_lname", "left")
        .select("product_name", "times_ordered", "avg_energy")
        .orderBy(F.desc("times_ordered"), "product_name")
    )


def department_day_volume(wh: Warehouse, k: int = 5) -> DataFrame:
    """Distinct orders per (department, weekday) for the top ``k`` departments by lines."""
    top = top_departments(wh, k).select("department")
    lines = wh.with_department(wh.prior_with_products()).join(F.broadcast(top), "department", "left_semi")
    per_order = lines.select("department", "order_dow", "order_id").distinct()
    return (
        per_order.groupBy("department", "order_dow").agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("department", "order_dow")
    )


def reorder_ratio_by_hour(wh: Warehouse) -> DataFrame:
    hour = F.col("order_hour_of_day")
    per_hour = wh.prior_detail.groupBy(hour.alias("hour")).agg(
        F.count_if(F.col("reordered") == 1).alias("reordered_lines"),
        F.count_if(F.col("reordered") == 0).alias("first_time_lines"),
    )
    return per_hour.withColumn(
        "reorder_ratio",
        F.when(F.col("first_time_lines") > 0, F.col("reordered_lines") / F.col("first_time_lines")),
    ).orderBy("hour")
