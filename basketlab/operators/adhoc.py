"""Running a user's read-only SQL statement over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.audit import extract_sql, with_policy
from basketlab.operators.warehouse import Warehouse


class PolicyRejected(ValueError):
    """The statement broke the read-only policy; the message names the rule."""


def register_views(wh: Warehouse) -> None:
    """The warehouse tables as temporary views under the names statements use."""
    views = {
        "orders": wh.orders,
        "order_products__prior": wh.prior,
        "order_products__train": wh.train,
        "products": wh.products,
        "aisles": wh.aisles,
        "departments": wh.departments,
    }
    if wh.product_enriched is not None:
        views["product_enriched"] = wh.product_enriched
    if wh.holiday_features is not None:
        views["holiday_features"] = wh.holiday_features
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def policy_rule(spark: SparkSession, statement: str) -> str | None:
    """The first policy rule a statement breaks, or None. Evaluates the same column
    rules that audit the query log, on a one-row table holding the statement."""
    one = spark.createDataFrame([(statement,)], "raw_output string").select(
        extract_sql(F.col("raw_output")).alias("sql")
    )
    return with_policy(one).first()["policy_rule"]


def adhoc_sql(wh: Warehouse, statement: str, max_rows: int | None = None) -> DataFrame:
    """Run ``statement`` (Spark SQL) over the warehouse once it passes the policy.

    All rows of the result are returned, or the first ``max_rows`` if that is given.

    The policy is a lint on the text, not a security boundary: only trusted
    callers should reach this.
    """
    spark = wh.orders.sparkSession
    rule = policy_rule(spark, statement)
    if rule is not None:
        raise PolicyRejected(rule)
    register_views(wh)
    cleaned = spark.createDataFrame([(statement,)], "s string").select(extract_sql(F.col("s"))).first()[0]
    result = spark.sql(cleaned.rstrip(";"))
    return result if max_rows is None else result.limit(max_rows)
