"""Analysis patterns over the clean warehouse: time, segments, co-purchase, nutrition, holidays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions import day_name, half_up_mean, half_up_ratio, top_k
from basketlab.operators.kpis import basket_sizes
from basketlab.operators.warehouse import Warehouse


def orders_by_day_hour(wh: Warehouse) -> DataFrame:
    return (
        wh.orders.groupBy("order_dow", F.col("order_hour_of_day").alias("hour"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .select("order_dow", day_name("order_dow").alias("day_name"), "hour", "order_count")
        .orderBy("order_dow", "hour")
    )


def segment_label(total: str, low: int, medium: int):
    return (
        F.when(F.col(total) <= low, F.lit(f"Low (1-{low} orders)"))
        .when(F.col(total) <= medium, F.lit(f"Medium ({low + 1}-{medium} orders)"))
        .otherwise(F.lit(f"High ({medium}+ orders)"))
    )


def customer_segments(wh: Warehouse, low: int = 3, medium: int = 10) -> DataFrame:
    """Users bucketed by their number of orders (all eval sets)."""
    per_user = wh.orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_orders"))
    return (
        per_user.groupBy(segment_label("total_orders", low, medium).alias("segment"))
        .agg(F.count(F.lit(1)).alias("user_count"), half_up_mean("total_orders").alias("avg_orders"))
        .orderBy("avg_orders", "segment")
    )


def co_purchase(wh: Warehouse, seed: str = "banana", k: int | None = 10,
                distinct_orders: bool = False) -> DataFrame:
    """Names most often in the same prior baskets as a name containing ``seed``.

    Each non-matching line of an order with m matching lines adds m (or 1 with
    ``distinct_orders``) to its name. The per-order match count is an aggregate
    on order_id, the lines' partitioning key, so joining it back adds no
    shuffle; only the final per-name sum shuffles, after map-side combining.
    """
    lines = wh.prior_with_products().withColumn(
        "_match", F.lower("product_name").contains(seed.lower())
    )
    seeds = (
        lines.groupBy("order_id").agg(F.count_if("_match").alias("_m")).where(F.col("_m") > 0)
    )
    weight = F.lit(1) if distinct_orders else F.col("_m")
    return top_k(
        lines.where(~F.col("_match")).join(seeds, "order_id")
        .groupBy("product_name").agg(F.sum(weight).cast("long").alias("co_purchase_count")),
        k, [F.desc("co_purchase_count"), F.asc("product_name")],
    )


def reorder_by_department(wh: Warehouse) -> DataFrame:
    per_product = wh.lines_by_product(
        F.count(F.lit(1)).alias("_n"), F.sum("reordered").alias("_r")
    )
    return (
        wh.with_department(per_product).groupBy("department")
        .agg(F.sum("_n").alias("total_items"), F.sum("_r").cast("long").alias("reordered_items"))
        .withColumn("reorder_rate_pct", half_up_ratio("reordered_items", "total_items", 2, 100))
        .orderBy(F.desc("reorder_rate_pct"), "department")
    )


def new_vs_returning(wh: Warehouse) -> DataFrame:
    return (
        wh.orders.groupBy("order_dow").agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("order_number") == 1).alias("new_customer_orders"),
        )
        .select(
            day_name("order_dow").alias("day"), "total_orders", "new_customer_orders",
            half_up_ratio("new_customer_orders", "total_orders", 2, 100).alias("new_pct"),
            "order_dow",
        )
        .orderBy("order_dow").drop("order_dow")
    )


def nutrition_by_name(product_enriched: DataFrame, grades: Sequence[str]) -> DataFrame:
    """Nutrition rows with a listed grade, keyed by lower-cased name."""
    return (
        product_enriched.where(F.col("nutrition_grade_fr").isin(*grades))
        .withColumn("_lname", F.lower("product_name"))
        .drop("product_name")
    )


def lines_per_name_key(wh: Warehouse) -> DataFrame:
    """(product_name, _lname, _lines): prior lines per product name, before any nutrition join."""
    return (
        wh.lines_by_product(F.count(F.lit(1)).alias("_n"))
        .groupBy("product_name").agg(F.sum("_n").alias("_lines"))
        .withColumn("_lname", F.lower("product_name"))
    )


def healthy_top_products(wh: Warehouse, grades: Sequence[str] = ("a", "b"), k: int | None = 10,
                         dedupe: bool = False) -> DataFrame:
    """Most ordered names whose nutrition rows have a listed grade.

    Every line pairs with every matching nutrition row, so repeated nutrition
    rows multiply the count (``dedupe`` pairs with one averaged row per name and
    grade instead). Lines are counted per name first, and the count is then
    multiplied through the (much smaller) nutrition join.
    """
    if dedupe:
        from basketlab.operators.views import nutrition_groups

        nutrition = nutrition_groups(wh.product_enriched).where(
            F.col("nutrition_grade_fr").isin(*grades)
        )
    else:
        nutrition = nutrition_by_name(wh.product_enriched, grades)
    keys = ["product_name", "nutrition_grade_fr", "energy_100g", "proteins_100g", "sugars_100g"]
    pairs = lines_per_name_key(wh).join(nutrition, "_lname")
    counts = pairs.groupBy(*keys).agg(F.sum("_lines").alias("times_ordered"))
    return top_k(counts, k, [F.desc("times_ordered")] + [F.asc_nulls_first(c) for c in keys])


def holiday_impact(wh: Warehouse) -> DataFrame:
    """Orders paired with holidays whose day of year equals order_id mod 365 (a synthetic date).

    Orders are counted per residue first (at most 365 rows), so the join to
    the holiday table is between two small tables.
    """
    per_residue = wh.orders.groupBy(F.pmod("order_id", F.lit(365)).alias("_doy")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    holidays = wh.holiday_features.select("holiday", "date", F.dayofyear("date").alias("_doy"))
    per_holiday = (
        holidays.join(F.broadcast(per_residue), "_doy")
        .groupBy("holiday", "date").agg(F.sum("_n").alias("holiday_orders"))
    )
    everything = Window.partitionBy()
    return (
        per_holiday.withColumn(
            "avg_daily_orders",
            half_up_ratio(F.sum("holiday_orders").over(everything), F.count(F.lit(1)).over(everything), 2),
        )
        .orderBy(F.desc("holiday_orders"), "holiday", "date")
    )


def basket_size_by_department(wh: Warehouse) -> DataFrame:
    """Mean number of a department's lines per order containing it."""
    per_order_dept = (
        wh.prior_with_products().groupBy("order_id", "department_id")
        .agg(F.count(F.lit(1)).alias("_items"))
    )
    per_dept = per_order_dept.groupBy("department_id").agg(
        F.sum("_items").alias("_lines"), F.count(F.lit(1)).alias("_orders")
    )
    return (
        wh.with_department(per_dept)
        .select("department", half_up_ratio("_lines", "_orders", 2).alias("avg_basket_size"))
        .orderBy(F.desc("avg_basket_size"), "department")
    )


def most_active_users(wh: Warehouse, k: int | None = 10) -> DataFrame:
    """Users with the most prior lines, over their orders that have lines."""
    per_order = wh.prior_detail.groupBy("order_id", "user_id").agg(
        F.count(F.lit(1)).alias("_items"), F.max("order_number").alias("_num")
    )
    per_user = per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_items").alias("total_items"),
        F.max("_num").alias("max_order_sequence"),
    ).withColumn("avg_basket_size", half_up_ratio("total_items", "total_orders", 2))
    return top_k(
        per_user.select("user_id", "total_orders", "total_items", "avg_basket_size", "max_order_sequence"),
        k, [F.desc("total_items"), F.asc("user_id")],
    )


def aisle_daypart(wh: Warehouse, morning: tuple[int, int] = (6, 11), evening: tuple[int, int] = (17, 21),
                  min_morning: int = 10000, k: int | None = 15) -> DataFrame:
    """Per aisle, lines in morning and evening hour ranges (inclusive); lines, not orders."""
    hour = F.col("order_hour_of_day")
    per_product = wh.lines_by_product(
        F.count_if(hour.between(*morning)).alias("_m"),
        F.count_if(hour.between(*evening)).alias("_e"),
    )
    per_aisle = wh.with_aisle(per_product).groupBy("aisle").agg(
        F.sum("_m").alias("morning_orders"), F.sum("_e").alias("evening_orders")
    )
    return top_k(
        per_aisle.where(F.col("morning_orders") > min_morning),
        k, [F.desc("morning_orders"), F.asc("aisle")],
    )
