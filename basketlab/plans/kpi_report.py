"""All twelve KPIs from the stored warehouse, as one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import kpis
from basketlab.operators.warehouse import Warehouse
from basketlab.plans.loading import core_store, resume_core_load, stable_root
from basketlab.sources.store import TableStore

#: Each KPI with the column that names its items (None: a single figure) and the one that holds its values.
KPIS = (
    (kpis.total_orders, None, "total_orders"),
    (kpis.avg_basket_size, None, "avg_basket_size"),
    (kpis.reorder_rate, None, "reorder_rate_pct"),
    (kpis.repeat_purchase_rate, None, "repeat_purchase_rate_pct"),
    (kpis.avg_days_between_orders, None, "avg_days_between_orders"),
    (kpis.basket_diversity, None, "avg_aisles_per_order"),
    (kpis.orders_by_day, "day_name", "order_count"),
    (kpis.orders_by_hour, "hour", "order_count"),
    (kpis.top_products, "product_name", "times_ordered"),
    (kpis.top_aisles, "aisle", "items_ordered"),
    (kpis.top_departments, "department", "items_ordered"),
    (kpis.retention_by_cohort, "cohort", "retention_rate_pct"),
)


def kpi_report(wh: Warehouse) -> DataFrame:
    """(kpi, item, value): one row per figure; single figures have the item 'all'."""
    return reduce(DataFrame.unionByName, [
        kpi(wh).select(
            F.lit(kpi.__name__).alias("kpi"),
            (F.lit("all") if item is None else F.col(item).cast("string")).alias("item"),
            F.col(value).cast("double").alias("value"),
        )
        for kpi, item, value in KPIS
    ])


def kpi_report_from_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the KPI report over the stored warehouse of ``folder``, replacing the last report whole.

    The raw tables are cleaned only if their present files have not been loaded yet.
    """
    resume_core_load(spark, folder)
    report = TableStore(spark, stable_root(spark, "dashboards", folder))
    report.write("kpi_report", kpi_report(Warehouse.stored(core_store(spark, folder))))
    return report.read("kpi_report")
