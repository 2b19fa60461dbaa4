"""Reading the raw input tables from a folder of Parquet files.

Each table is one Parquet file or folder named ``<table>.parquet`` inside the
folder given by the caller. Columns are selected by name so that extra columns
in a delivery do not change any operator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketlab.schemas import RAW_SCHEMAS

# The six raw basket tables, in load order (dimensions before facts).
CORE_TABLES = (
    "departments",
    "aisles",
    "products",
    "shop_orders",
    "order_products_prior",
    "order_products_train",
)

# Columns of each raw table, in their stored order.
RAW_COLUMNS = {
    "departments": ("department_id", "department"),
    "aisles": ("aisle_id", "aisle"),
    "products": ("product_id", "product_name", "aisle_id", "department_id"),
    "shop_orders": (
        "order_id", "user_id", "eval_set", "order_number", "order_dow",
        "order_hour_of_day", "days_since_prior_order",
    ),
    "order_products_prior": ("order_id", "product_id", "add_to_cart_order", "reordered"),
    "order_products_train": ("order_id", "product_id", "add_to_cart_order", "reordered"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when it has one."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """The raw basket tables as delivered, repeats and bad rows included."""

    departments: DataFrame
    aisles: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_products_prior: DataFrame
    order_products_train: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(**{name: read_table(spark, folder, name) for name in CORE_TABLES})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CORE_TABLES}
