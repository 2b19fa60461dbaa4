"""Basket lines are dealt to as many tasks as their number asks for, and stay there."""

from dataclasses import replace

from basketlab.operators import histories, kpis, profiles, quarantine, warehouse
from tests.small_warehouse import small_warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_history_audit_deals_lines_by_number(spark, monkeypatch):
    monkeypatch.setattr(histories, "line_tasks", lambda lines: 17)
    orders = spark.createDataFrame([(1, 1, 1, None)], "order_id LONG, user_id LONG, order_number INT, days_since_prior_order DOUBLE")
    lines = spark.createDataFrame([(1, 7, 0)], "order_id LONG, product_id LONG, reordered INT")
    dealt = [line for line in plan(histories.audit_order_history(orders, lines)).splitlines() if "RepartitionByExpression" in line]
    assert len(dealt) == 2 and all("], 17" in line for line in dealt)


def test_loaded_lines_are_dealt_by_number(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "line_tasks", lambda lines: 17, raising=False)
    lines = spark.createDataFrame([(1, 7, 1, 0)], "order_id LONG, product_id LONG, add_to_cart_order INT, reordered INT")
    assert "], 17" in plan(quarantine.classify_lines(lines, lines.select("order_id"), lines.select("product_id")))


def test_allergens_are_counted_where_the_lines_were_dealt(spark):
    food = spark.createDataFrame([("banana", "milk, soy"), ("KEFIR", "milk")], "product_name STRING, ingredients_text STRING")
    wh = replace(small_warehouse(spark), product_enriched=food, tasks=17)
    found = histories.allergen_exposure(wh)
    assert "Expand" not in plan(found) and "], 17" in plan(found)
    names = {r.product_id: r.product_name.lower() for r in wh.products.collect()}
    carried, want = {"banana": ("milk", "soy"), "kefir": ("milk",)}, {}
    for r in wh.prior_of_kept_orders.collect():
        for allergen in carried.get(names.get(r.product_id), ()):
            want.setdefault((r.user_id, allergen), []).append((r.product_id, r.order_id, r.order_number))
    assert want and {(r.user_id, r.allergen): (r.products, r.orders, r.last_order_number) for r in found.collect()} == {
        key: (len({p for p, _, _ in v}), len({o for _, o, _ in v}), max(n for _, _, n in v)) for key, v in want.items()}


def test_lines_of_many_products_are_joined_without_a_sort(spark, monkeypatch):
    few = small_warehouse(spark)
    monkeypatch.setattr(warehouse, "FEW_PRODUCTS", 0, raising=False)
    many = small_warehouse(spark)
    for lines in (lambda wh: wh.prior_with_products(), lambda wh: wh.prior, lambda wh: wh.train):
        assert "strategy=shuffle_hash" in plan(lines(many)) and "strategy=shuffle_hash" not in plan(lines(few))
        assert sorted(map(repr, lines(many).collect())) == sorted(map(repr, lines(few).collect())) != []


def test_snapshot_deals_baskets_by_number(spark):
    assert "], 17" in plan(profiles.kpi_snapshot(replace(small_warehouse(spark), tasks=17)))


def test_basket_sizes_are_counted_in_tasks_by_number(spark):
    assert "], 17" in plan(kpis.basket_sizes(replace(small_warehouse(spark), tasks=17)))
