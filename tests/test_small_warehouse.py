"""KPIs and patterns on a warehouse small enough to check by hand."""

import pytest

from basketlab.operators import kpis, patterns, views
from tests.small_warehouse import small_warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return small_warehouse(spark)


def one(df):
    return df.first()[0]


def test_single_figures(wh):
    assert one(kpis.total_orders(wh)) == 6
    assert one(kpis.avg_basket_size(wh)) == 2.0
    assert one(kpis.reorder_rate(wh)) == 12.5
    assert one(kpis.repeat_purchase_rate(wh)) == 66.67
    assert one(kpis.avg_days_between_orders(wh)) == 14.67
    assert one(kpis.basket_diversity(wh)) == 1.75


def test_top_products_counts_distinct_orders(wh):
    rows = [tuple(r) for r in kpis.top_products(wh).collect()]
    assert rows == [("Banana", 3), ("Greek Yogurt", 2), ("Whole Milk", 2), ("Organic Banana", 1)]


def test_product_history_counts_prior_and_train(wh):
    got = {r.product_id: r.times_ordered for r in views.product_history(wh).collect()}
    assert got == {1: 4, 2: 1, 3: 3, 4: 2}


def test_co_purchase_weights_each_seed_line(wh):
    rows = {r.product_name: r.co_purchase_count for r in patterns.co_purchase(wh, "banana").collect()}
    assert rows == {"Greek Yogurt": 2, "Whole Milk": 1}
    rows = {r.product_name: r.co_purchase_count
            for r in patterns.co_purchase(wh, "banana", distinct_orders=True).collect()}
    assert rows == {"Greek Yogurt": 1, "Whole Milk": 1}


def test_reorder_by_department(wh):
    rows = {r.department: (r.total_items, r.reordered_items, r.reorder_rate_pct)
            for r in patterns.reorder_by_department(wh).collect()}
    assert rows == {"produce": (4, 1, 25.0), "dairy eggs": (4, 0, 0.0)}


def test_healthy_products_multiply_by_repeated_nutrition_rows(wh):
    rows = {r.product_name: r.times_ordered for r in patterns.healthy_top_products(wh).collect()}
    assert rows == {"Greek Yogurt": 4, "Whole Milk": 2}
    rows = {r.product_name: r.times_ordered for r in patterns.healthy_top_products(wh, dedupe=True).collect()}
    assert rows == {"Greek Yogurt": 2, "Whole Milk": 2}


def test_holiday_impact_uses_order_id_residue(wh):
    rows = sorted((r.holiday, str(r.date), r.holiday_orders) for r in patterns.holiday_impact(wh).collect())
    assert rows == [("New Year's Day", "2020-01-01", 1), ("New Year's Day", "2021-01-01", 1)]


def test_customer_segments_edges(spark):
    from basketlab.operators.warehouse import Warehouse
    from basketlab.schemas import RAW_SCHEMAS
    from basketlab.sources.tables import RawTables

    orders = []
    oid = 0
    for user, n in ((1, 3), (2, 4), (3, 10), (4, 11)):
        for k in range(1, n + 1):
            oid += 1
            orders.append((oid, user, "prior", k, 1, 10, None if k == 1 else 7.0))
    empty_lines = spark.createDataFrame([], RAW_SCHEMAS["order_products_prior"])
    raw = RawTables(
        spark.createDataFrame([(1, "d")], RAW_SCHEMAS["departments"]),
        spark.createDataFrame([(1, "a")], RAW_SCHEMAS["aisles"]),
        spark.createDataFrame([], RAW_SCHEMAS["products"]),
        spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"]),
        empty_lines, empty_lines,
    )
    seg = {r.segment: r.user_count for r in patterns.customer_segments(Warehouse.from_raw(raw)).collect()}
    assert seg == {"Low (1-3 orders)": 1, "Medium (4-10 orders)": 2, "High (10+ orders)": 1}


@pytest.mark.parametrize("users,sizes", [(23, [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]), (7, [1] * 7), (30, [3] * 10)])
def test_retention_cohorts_are_ntile(spark, users, sizes):
    from basketlab.operators.warehouse import Warehouse
    from basketlab.schemas import RAW_SCHEMAS
    from basketlab.sources.tables import RawTables

    orders = [(u * 10 + 1, u * 7 + 3, "prior", 1, 1, 10, None) for u in range(users)]
    empty_lines = spark.createDataFrame([], RAW_SCHEMAS["order_products_prior"])
    raw = RawTables(
        spark.createDataFrame([(1, "d")], RAW_SCHEMAS["departments"]),
        spark.createDataFrame([(1, "a")], RAW_SCHEMAS["aisles"]),
        spark.createDataFrame([], RAW_SCHEMAS["products"]),
        spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"]).repartition(5),
        empty_lines, empty_lines,
    )
    got = [r.total_users for r in kpis.retention_by_cohort(Warehouse.from_raw(raw)).collect()]
    assert got == sizes


def test_half_up_rounding(spark):
    from pyspark.sql import functions as F

    from basketlab.functions import half_up_ratio

    rows = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (1, 8), (5, 0)], "n long, d long")
    got = [r[0] for r in rows.select(half_up_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, 0.33, 0.67, 0.13, None]
