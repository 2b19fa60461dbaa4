"""Results that must not depend on partitioning, size, file formats or earlier runs."""

import os
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketlab.functions.numeric import number_text
from basketlab.operators import adhoc, audit, kpis, mining, warehouse
from basketlab.plans import loading
from basketlab.plans.reports import reorder_propensity_model
from basketlab.schemas import RAW_SCHEMAS
from basketlab.sources.exports import export_csv
from basketlab.sources.tables import RawTables
from basketlab.streaming import ingest
from basketlab.sources.store import TableStore
from tests.small_warehouse import small_warehouse
from tests.test_loads_and_streams import planted


@pytest.mark.parametrize("users", [7, 50_003])
def test_tiles_equal_ntile(spark, users):
    df = spark.range(users).select((F.col("id") * 7 % 1_000_003).alias("user_id")).repartition(13)
    ranked = kpis.rank_by(df, "user_id").withColumn("tile", kpis.equal_tiles("rank0", "rows", 10))
    for _ in range(3):
        ids = [r.user_id for r in ranked.orderBy("tile", "user_id").collect()]
        assert ids == sorted(ids)
        sizes = [r["count"] for r in ranked.groupBy("tile").count().orderBy("tile").collect()]
        assert len(sizes) == min(10, users) and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_adhoc_result_is_whole(spark):
    statement = "SELECT o.order_id FROM orders o CROSS JOIN (SELECT explode(sequence(1, 900)) AS n) s"
    wh = small_warehouse(spark)
    orders = wh.orders.count()
    assert adhoc.adhoc_sql(wh, statement).count() == 900 * orders
    assert adhoc.adhoc_sql(wh, statement, max_rows=5).count() == 5


def test_reach_is_exact(spark):
    wh = small_warehouse(spark)
    lines = {(r.product_name, r.user_id) for r in wh.prior_with_products().collect()}
    expected = {name: sum(n == name for n, _ in lines) for name, _ in lines}
    assert {r.product_name: r.unique_users for r in mining.approx_product_reach(wh).collect()} == expected


def test_frequent_pairs_equal_a_plain_count(spark):
    wh = small_warehouse(spark)
    baskets = {}
    for r in wh.prior_with_products().collect():
        baskets.setdefault(r.order_id, set()).add(r.product_name)
    for support in (0.001, 0.5):
        count = Counter(pair for names in baskets.values() for pair in combinations(sorted(names), 2))
        expected = {(*pair, n, n / len(baskets)) for pair, n in count.items() if n >= support * len(baskets)}
        found = mining.co_purchase_all_pairs(wh, support)
        assert {tuple(r) for r in found.collect()} == expected


def test_tasks_share_the_lines(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "LINES_PER_TASK", 100)
    lines = spark.range(5000).selectExpr("id AS order_id", "id AS product_id", "1 AS add_to_cart_order", "1 AS reordered")
    dealt = warehouse.distinct_lines(lines, warehouse.line_tasks(lines))
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) < 200


def test_resumed_load_notices_new_rows(spark, scratch):
    for name, df in planted(spark).as_dict().items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    first = {r.table_name: r.row_count for r in loading.resume_core_load(spark, scratch).collect()}
    assert first == {r.table_name: r.row_count for r in loading.resume_core_load(spark, scratch).collect()}
    more = spark.createDataFrame([(50, 9, "prior", 1, 3, 12, None)], RAW_SCHEMAS["shop_orders"])
    more.write.mode("append").parquet(f"{scratch}/shop_orders.parquet")
    again = {tuple(r) for r in loading.resume_core_load(spark, scratch).collect()}
    assert again == {tuple(r) for r in loading.load_core_warehouse(spark, scratch).collect()}
    assert dict((t, n) for t, n, _ in again)["orders"] == first["orders"] + 1


def test_csv_keeps_text_as_it_is(spark, scratch):
    rows = [(" lead", "1"), ("trail ", "2.5"), ("", None), (None, "3"), ('a "b",\nc', "4")]
    df = spark.createDataFrame(rows, "t string, n string")
    back = export_csv(df, f"{scratch}/csv")
    assert {r.t for r in back.collect()} == {r[0] for r in rows}
    assert dict(back.dtypes)["n"] == "double"
    kept = export_csv(spark.createDataFrame([("12d",), ("7",)], "n string"), f"{scratch}/suffix")
    assert kept.dtypes == [("n", "string")]


def test_numbers(spark):
    texts = ["12d", "1f", "0x1p3", "1.5", " -2e3 ", ".5", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    assert [r.v for r in df.select(number_text(F.col("t")).alias("v")).collect()] == [None, None, None, 1.5, -2000.0, 0.5, None, None]


def test_reviews_must_be_one_object(spark):
    # Reviewer replies made up for the test.
    replies = ['{"passed": false}', '{"passed": false} trailing words', '{"passed": false} {"passed": false}', '{"passed": false}, {"a": 1}', "[]"]
    df = spark.createDataFrame([(t,) for t in replies], "review_json string").coalesce(1)
    assert [(r.parsed, r.review_passed) for r in audit.with_review(df).collect()] == [(True, False)] + [(False, True)] * 4


def test_corrected_line_is_loaded(spark, scratch):
    schema = RAW_SCHEMAS["order_products_prior"]
    store = TableStore(spark, f"{scratch}/store")
    for k, row in enumerate([(1, 1, 1, 2), (1, 1, 1, 1), (1, 1, 1, 1)]):
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{scratch}/in")
        ingest.ingest_prior_lines(spark, spark.readStream.schema(schema).parquet(f"{scratch}/in"), store.root).awaitTermination()
    assert [r.reordered for r in ingest.published(store, ingest.LINES).collect()] == [1]
    assert [r.reordered for r in ingest.published(store, ingest.QUARANTINE).collect()] == [2]


def test_model_ranks_users_it_never_saw(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    scored = reorder_propensity_model(spark, folder).where("user_id % 2 = 1")
    bought = RawTables.read(spark, folder).order_products_train.select("order_id", "product_id").distinct().withColumn("y", F.lit(1))
    rows = scored.join(bought, ["order_id", "product_id"], "left").select("p_reorder", F.coalesce("y", F.lit(0)).alias("y")).toPandas()
    rank, ones = rows["p_reorder"].rank(), int(rows["y"].sum())
    assert (rank[rows["y"] == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(rows) - ones)) >= 0.70
