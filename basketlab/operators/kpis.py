"""The twelve headline KPIs over the clean warehouse.

Counts are exact; ratios are rounded half up from the exact quotient
(``basketlab.functions.numeric``). Line-level KPIs use prior lines only;
order-level KPIs use all orders.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions import day_name, half_up_mean, half_up_ratio, top_k
from basketlab.operators.warehouse import Warehouse


def total_orders(wh: Warehouse) -> DataFrame:
    return wh.orders.agg(F.count(F.lit(1)).alias("total_orders"))


def basket_sizes(wh: Warehouse) -> DataFrame:
    """(order_id, items): prior lines per order that has any.

    Lines that are still hash-partitioned by order_id are not shuffled again.
    """
    return wh.dealt_by(wh.prior.select("order_id"), "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))


def avg_basket_size(wh: Warehouse) -> DataFrame:
    return basket_sizes(wh).agg(half_up_mean("items").alias("avg_basket_size"))


def orders_by_day(wh: Warehouse) -> DataFrame:
    return (
        wh.orders.groupBy("order_dow").agg(F.count(F.lit(1)).alias("order_count"))
        .select("order_dow", day_name("order_dow").alias("day_name"), "order_count")
        .orderBy("order_dow")
    )


def orders_by_hour(wh: Warehouse) -> DataFrame:
    return (
        wh.orders.groupBy(F.col("order_hour_of_day").alias("hour"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("hour")
    )


def _name_order_pairs(wh: Warehouse) -> DataFrame:
    """Distinct (product_name, order_id) of warehouse prior lines.

    Most pairs are distinct already, so they are dealt by order before they are compared.
    """
    return wh.dealt_by(wh.prior_with_products().select("product_name", "order_id"), "order_id").distinct()


def top_products(wh: Warehouse, k: int | None = 10) -> DataFrame:
    """Product names in the most distinct prior orders; ties by name.

    Names are not unique across ids and two ids with one name can share an
    order, so per-id counts cannot be added up; the distinct (name, order)
    pairs are counted instead.
    """
    counts = (
        _name_order_pairs(wh).groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("times_ordered"))
    )
    return top_k(counts, k, [F.desc("times_ordered"), F.asc("product_name")])


def top_aisles(wh: Warehouse, k: int | None = 10) -> DataFrame:
    per_product = wh.lines_by_product(F.count(F.lit(1)).alias("items"))
    counts = wh.with_aisle(per_product).groupBy("aisle").agg(F.sum("items").alias("items_ordered"))
    return top_k(counts, k, [F.desc("items_ordered"), F.asc("aisle")])


def top_departments(wh: Warehouse, k: int | None = 10) -> DataFrame:
    per_product = wh.lines_by_product(F.count(F.lit(1)).alias("items"))
    counts = (
        wh.with_department(per_product).groupBy("department")
        .agg(F.sum("items").alias("items_ordered"))
    )
    return top_k(counts, k, [F.desc("items_ordered"), F.asc("department")])


def reorder_rate(wh: Warehouse) -> DataFrame:
    return wh.prior.agg(
        half_up_ratio(F.sum("reordered"), F.count(F.lit(1)), 2, 100).alias("reorder_rate_pct")
    )


def user_max_order(wh: Warehouse) -> DataFrame:
    """(user_id, max_order_number, n_orders) over all warehouse orders."""
    return wh.orders.groupBy("user_id").agg(
        F.max("order_number").alias("max_order_number"),
        F.count(F.lit(1)).alias("n_orders"),
    )


def repeat_purchase_rate(wh: Warehouse, min_orders: int = 2) -> DataFrame:
    """Share of users with some order_number >= ``min_orders``.

    Reduced per user first, so no distinct count needs an Expand.
    """
    return user_max_order(wh).agg(
        half_up_ratio(
            F.count_if(F.col("max_order_number") >= min_orders), F.count(F.lit(1)), 2, 100
        ).alias("repeat_purchase_rate_pct")
    )


def avg_days_between_orders(wh: Warehouse) -> DataFrame:
    return wh.orders.agg(half_up_mean("days_since_prior_order").alias("avg_days_between_orders"))


def rank_by(df: DataFrame, key: str) -> DataFrame:
    """Add ``rank0``: the 0-based position of each row by ``key`` (distinct numbers), and ``rows``, the row count.

    A global ``row_number`` would pull every row into one task. Instead the keys
    are cut into ranges at split points that are fixed first, as plain values:
    each range numbers its own rows, and the range sizes (one row per range) give
    each range's offset. Both use the same ranges however often Spark evaluates them.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    points = df.select(F.percentile_approx(key, shares, 10_000)).first()[0] or [0]
    splits = [-float("inf"), *sorted({float(p) for p in points}), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="_key", outputCol="_range")
    ranged = cut.transform(df.withColumn("_key", F.col(key).cast("double"))).drop("_key")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("rows"),
    )
    local = Window.partitionBy("_range").orderBy(key)
    return (
        ranged.join(F.broadcast(offsets), "_range")  # one row per range
        .withColumn("rank0", F.col("_offset") + F.row_number().over(local) - 1)
        .drop("_range", "_offset")
    )


def equal_tiles(rank0: str, rows: str, tiles: int):
    """NTILE from a 0-based rank: sizes differ by at most one, larger tiles first."""
    q = F.floor(F.col(rows) / tiles)
    m = F.col(rows) - q * tiles
    r = F.col(rank0)
    big = q + 1
    return F.when(F.col(rows) < tiles, r + 1).otherwise(
        F.when(r < m * big, F.floor(r / big) + 1).otherwise(m + F.floor((r - m * big) / q) + 1)
    ).cast("int")


def retention_by_cohort(wh: Warehouse, cohorts: int = 10, min_orders: int = 5) -> DataFrame:
    """Users cut into ``cohorts`` equal tiles by user_id; share reaching ``min_orders``."""
    ranked = rank_by(user_max_order(wh), "user_id")
    tiled = ranked.withColumn("cohort", equal_tiles("rank0", "rows", cohorts))
    return (
        tiled.groupBy("cohort").agg(
            F.count(F.lit(1)).alias("total_users"),
            F.count_if(F.col("max_order_number") >= min_orders).alias("retained_after_5"),
        )
        .withColumn("retention_rate_pct", half_up_ratio("retained_after_5", "total_users", 2, 100))
        .orderBy("cohort")
    )


def aisles_per_order(wh: Warehouse) -> DataFrame:
    """(order_id, aisles): distinct aisles among each prior basket's products."""
    return (
        wh.dealt_by(wh.prior_with_products().select("order_id", "aisle_id"), "order_id").groupBy("order_id")
        .agg(F.count_distinct("aisle_id").alias("aisles"))
    )


def basket_diversity(wh: Warehouse) -> DataFrame:
    return aisles_per_order(wh).agg(half_up_mean("aisles").alias("avg_aisles_per_order"))
