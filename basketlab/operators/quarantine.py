"""The warehouse rules as row classifiers: each distinct input row gets the
first rule it breaks, or NULL when the warehouse keeps it.

These give the same kept rows as ``basketlab.operators.warehouse`` and add
the rejected rows with a reason, for loads that must account for every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.warehouse import MAX_PRODUCT_NAME, line_tasks


def _flag_present(df: DataFrame, keys: DataFrame, key: str, flag: str, broadcast: bool) -> DataFrame:
    marked = keys.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(F.broadcast(marked) if broadcast else marked, key, "left")


def classify_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    df = _flag_present(products.distinct(), aisles, "aisle_id", "_a", True)
    df = _flag_present(df, departments, "department_id", "_d", True)
    rule = (
        F.when(F.coalesce(F.char_length("product_name") > MAX_PRODUCT_NAME, F.lit(True)), "product_name_length")
        .when(F.col("_a").isNull(), "aisle_missing")
        .when(F.col("_d").isNull(), "department_missing")
    )
    return df.withColumn("rule", rule).drop("_a", "_d")


def classify_orders(shop_orders: DataFrame) -> DataFrame:
    rule = (
        F.when(~F.coalesce(F.col("order_dow").between(0, 6), F.lit(False)), "order_dow_range")
        .when(~F.coalesce(F.col("order_hour_of_day").between(0, 23), F.lit(False)), "order_hour_range")
    )
    return shop_orders.repartition("order_id").distinct().withColumn("rule", rule)


def classify_lines(lines: DataFrame, order_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Lines with their first broken rule: reorder flag, then order, then product.

    The lines are partitioned by order_id for the dedupe and the order check;
    the product check is a join to product ids, which adaptive execution
    broadcasts while the product table is small.
    """
    df = lines.repartition(line_tasks(lines), "order_id").distinct()
    df = _flag_present(df, order_ids, "order_id", "_o", False)
    df = _flag_present(df, product_ids, "product_id", "_p", False)
    rule = (
        F.when(~F.coalesce(F.col("reordered").isin(0, 1), F.lit(False)), "reordered_domain")
        .when(F.col("_o").isNull(), "order_missing")
        .when(F.col("_p").isNull(), "product_missing")
    )
    return df.withColumn("rule", rule).drop("_o", "_p")
