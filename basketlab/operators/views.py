"""Wide and per-entity views of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.warehouse import Warehouse

ORDER_ITEM_COLUMNS = (
    "order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
    "days_since_prior_order", "product_id", "add_to_cart_order", "reordered",
    "product_name", "aisle", "department",
)


def order_items(wh: Warehouse) -> DataFrame:
    """Every warehouse prior line with its order, product, aisle and department."""
    wide = wh.with_department(wh.with_aisle(wh.prior_with_products()))
    return wide.select(*ORDER_ITEM_COLUMNS)


def user_summary(wh: Warehouse) -> DataFrame:
    """Per user, over orders with eval_set exactly 'prior'."""
    return (
        wh.orders.where(F.col("eval_set") == "prior")
        .groupBy("user_id").agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.avg("days_since_prior_order").alias("avg_days_between_orders"),
            F.max("order_number").alias("max_order_number"),
        )
    )


def product_history(wh: Warehouse) -> DataFrame:
    """Lines per product over prior and train lines together; a line in both counts twice."""
    both = wh.prior.select("product_id").unionByName(wh.train.select("product_id"))
    return both.groupBy("product_id").agg(F.count(F.lit(1)).alias("times_ordered"))


def nutrition_groups(product_enriched: DataFrame) -> DataFrame:
    """One row per (lower-cased name, grade) with mean energy, proteins and sugars.

    A NULL grade is its own group; grades keep their case.
    """
    return (
        product_enriched.withColumn("_lname", F.lower("product_name"))
        .groupBy("_lname", "nutrition_grade_fr").agg(
            F.avg("energy_100g").alias("energy_100g"),
            F.avg("proteins_100g").alias("proteins_100g"),
            F.avg("sugars_100g").alias("sugars_100g"),
        )
    )


def product_nutrition(wh: Warehouse) -> DataFrame:
    """Products joined to averaged nutrition groups on lower-cased name."""
    products = wh.products.select("product_id", "product_name", F.lower("product_name").alias("_lname"))
    return products.join(nutrition_groups(wh.product_enriched), "_lname").select(
        "product_id", "product_name", "nutrition_grade_fr", "energy_100g", "proteins_100g", "sugars_100g"
    )
