"""Load checks, loading jobs, exports and the KPI snapshot refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import constraints, kpis
from basketlab.operators.warehouse import Warehouse
from basketlab.plans import loading
from basketlab.plans.loading import stable_root
from basketlab.session import run_dir
from basketlab.sources.exports import export_csv
from basketlab.sources.store import TableStore
from basketlab.sources.tables import CORE_TABLES, read_table


def _raw(spark: SparkSession, folder: str, names=CORE_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_domains(_raw(spark, folder, (*CORE_TABLES, "food_facts")))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_primary_keys(_raw(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_foreign_keys(_raw(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.table_row_counts(_raw(spark, folder))


load_core_warehouse = loading.load_core_warehouse
resume_core_load = loading.resume_core_load
load_food_facts = loading.load_food_facts
load_holidays = loading.load_holidays


def export_result_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the top-products result (its count as text) as a headed CSV and read it back."""
    result = kpis.top_products(Warehouse.read(spark, folder)).select(
        "product_name", F.col("times_ordered").cast("string").alias("times_ordered")
    )
    return export_csv(result, f"{run_dir(spark, 'exports')}/top_products_csv")


def kpi_values(wh: Warehouse) -> DataFrame:
    """(kpi, value): every single-figure KPI as one long table, in one job."""
    parts = [
        kpis.total_orders(wh).select(F.lit("total_orders").alias("kpi"), F.col("total_orders").cast("double").alias("value")),
        kpis.avg_basket_size(wh).select(F.lit("avg_basket_size"), F.col("avg_basket_size")),
        kpis.reorder_rate(wh).select(F.lit("reorder_rate_pct"), F.col("reorder_rate_pct")),
        kpis.repeat_purchase_rate(wh).select(F.lit("repeat_purchase_rate_pct"), F.col("repeat_purchase_rate_pct")),
        kpis.avg_days_between_orders(wh).select(F.lit("avg_days_between_orders"), F.col("avg_days_between_orders")),
        kpis.basket_diversity(wh).select(F.lit("avg_aisles_per_order"), F.col("avg_aisles_per_order")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def kpi_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the KPI table and publish it as a new snapshot replacing the last one whole."""
    store = TableStore(spark, stable_root(spark, "dashboards", folder))
    store.write("kpi_snapshot", kpi_values(Warehouse.read(spark, folder)).coalesce(1))
    return store.read("kpi_snapshot")
