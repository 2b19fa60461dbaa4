"""Load checks with planted violations, resumable loads, exports and streaming restarts."""

import os

from pyspark.sql import functions as F

from basketlab.operators import constraints, mining
from basketlab.plans import loading
from basketlab.schemas import RAW_SCHEMAS
from basketlab.sources.exports import export_csv, export_json_lines
from basketlab.sources.store import TableStore
from basketlab.sources.tables import RawTables
from basketlab.streaming import ingest, monitors
from tests.small_warehouse import small_warehouse


def planted(spark):
    """Raw tables (made up) with one planted violation of each kind."""
    return RawTables(
        departments=spark.createDataFrame([(1, "produce"), (2, "d" * 101)], RAW_SCHEMAS["departments"]),
        aisles=spark.createDataFrame([(1, "fruit"), (1, "fruit")], RAW_SCHEMAS["aisles"]),
        products=spark.createDataFrame([(1, "Banana", 1, 1), (2, None, 1, 9), (3, "Kefir", 7, 1)],
                                       RAW_SCHEMAS["products"]),
        shop_orders=spark.createDataFrame(
            [(1, 1, "prior", 1, 0, 10, None), (1, 1, "prior", 1, 0, 10, None), (2, 1, "Prior", 2, 7, 24, 3.0)],
            RAW_SCHEMAS["shop_orders"]),
        order_products_prior=spark.createDataFrame(
            [(1, 1, 1, 0), (1, 1, 1, 0), (1, 3, 2, 2), (9, 1, 1, 1), (1, 8, 3, None)],
            RAW_SCHEMAS["order_products_prior"]),
        order_products_train=spark.createDataFrame([(2, 1, 1, 1)], RAW_SCHEMAS["order_products_train"]),
    )


def test_domain_key_and_reference_checks(spark):
    raw = planted(spark)
    food = spark.createDataFrame([(None,), ("A",), ("a",)], "nutrition_grade_fr string")
    dom = {(r.table_name, r.rule): r.violations
           for r in constraints.check_domains({**raw.as_dict(), "food_facts": food}).collect()}
    assert dom[("departments", "department_length")] == 1
    assert dom[("products", "product_name_not_null")] == 1
    assert dom[("products", "product_name_length")] == 0
    assert dom[("shop_orders", "eval_set_domain")] == 1
    assert dom[("shop_orders", "order_dow_range")] == 1
    assert dom[("shop_orders", "order_hour_range")] == 1
    assert dom[("order_products_prior", "reordered_domain")] == 1
    assert dom[("food_facts", "nutrition_grade_domain")] == 1
    pk = {r.table_name: (r.duplicated_keys, r.extra_rows) for r in constraints.check_primary_keys(raw.as_dict()).collect()}
    assert pk["aisles"] == (1, 1) and pk["shop_orders"] == (1, 1) and pk["order_products_prior"] == (1, 1)
    fk = {(r.child_table, r.child_column): (r.orphan_rows, r.orphan_values)
          for r in constraints.check_foreign_keys(raw.as_dict()).collect()}
    assert fk[("products", "department_id")] == (1, 1)
    assert fk[("products", "aisle_id")] == (1, 1)
    assert fk[("order_products_prior", "order_id")] == (1, 1)
    assert fk[("order_products_prior", "product_id")] == (1, 1)


def test_resumed_load_equals_uninterrupted(spark, scratch):
    raw = planted(spark)
    whole = {tuple(r) for r in loading.load_core(raw, TableStore(spark, f"{scratch}/whole")).collect()}
    store = TableStore(spark, f"{scratch}/resumed")
    original = TableStore.write
    calls = {"n": 0}

    def stop_on_fourth(self, table, df, partition_by=()):
        calls["n"] += 1
        if calls["n"] == 4:
            # A stop in the middle of a table write: a half-written attempt folder, no marker.
            df.limit(1).write.parquet(f"{self.root}/{table}/attempt-interrupted")
            raise KeyboardInterrupt
        return original(self, table, df, partition_by)

    TableStore.write = stop_on_fourth
    try:
        loading.load_core(raw, store)
    except KeyboardInterrupt:
        pass
    finally:
        TableStore.write = original
    resumed = {tuple(r) for r in loading.load_core(raw, store).collect()}
    assert resumed == whole
    for table in ("products", "orders", "order_products_prior"):
        a = sorted(map(tuple, TableStore(spark, f"{scratch}/whole").read(table).collect()))
        b = sorted(map(tuple, store.read(table).collect()))
        assert a == b
    assert {t: n for t, n, _ in whole}["order_products_prior"] == 1


def test_csv_and_json_round_trips(spark, scratch):
    df = spark.createDataFrame(
        [("a, \"quoted\"\nline", "12"), ("Açaí", "7"), (None, None)], "name string, n string")
    back = export_csv(df, f"{scratch}/csv")
    assert dict(back.dtypes)["n"] == "bigint"
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [("a, \"quoted\"\nline", 12), ("Açaí", 7), (None, None)], key=str)
    files = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]
    assert len(files) == 1
    scores = spark.createDataFrame([(1, "K01", "single_kpi", True, ""), (2, None, "adversarial", None, "ünï")],
                                   "run_id long, case_id string, category string, correct boolean, reason string")
    assert sorted(map(tuple, export_json_lines(scores, f"{scratch}/json").collect()), key=str) == sorted(
        map(tuple, scores.collect()), key=str)


def test_fuzzy_match_equals_brute_force(spark):
    wh = small_warehouse(spark)
    names = ["banana", "organic bananas", "greek yoghurt", "whole mlk", "kefir", "k", "  Kefir  "]
    nutrition = spark.createDataFrame([(n,) for n in names], "product_name string")
    from dataclasses import replace

    got = {r.product_id: (r.matched_name, r.distance)
           for r in mining.fuzzy_match_products(replace(wh, product_enriched=nutrition)).collect()}

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    cands = sorted({n.strip().lower() for n in names})
    expected = {}
    for pid, pname, _, _ in [(1, "Banana", 1, 1), (2, "Organic Banana", 1, 1), (3, "Greek Yogurt", 2, 2),
                             (4, "Whole Milk", 3, 2), (5, "Kefir", 3, 2)]:
        best = min((lev(pname.lower(), c), c) for c in cands)
        if best[0] <= 2:
            expected[pid] = (best[1], best[0])
    assert got == expected


def test_streams_restart_without_double_counting(spark, scratch):
    import datetime

    t = datetime.datetime(2026, 1, 5, 10, 30)
    rows = [  # made-up log rows: run 3 repeats, run 4 arrives a day late
        (1, None, 1, "q", "SELECT 1", None, [], [], 0, None, 1.0, t, t),
        (2, None, 1, "q", "SELECT 1", "boom", [], [], 0, None, None, t, t),
        (3, None, 1, "q", "SELECT 1", None, [], [], 0, None, 3.0, t + datetime.timedelta(hours=1), t),
        (3, None, 1, "q", "SELECT 1", None, [], [], 0, None, 3.0, t + datetime.timedelta(hours=1), t),
        (4, None, 1, "q", "SELECT 1", None, [], [], 0, None, 5.0, t, t + datetime.timedelta(days=1)),
    ]
    log = spark.createDataFrame(rows, RAW_SCHEMAS["query_runs"])
    src = f"{scratch}/log"
    root = f"{scratch}/monitor"
    log.where("run_id <= 3 AND logged_at = started_at").limit(3).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(RAW_SCHEMAS["query_runs"]).parquet(src)
    monitors.stream_query_log_monitor(spark, stream, root)
    log.where("run_id >= 3").coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(RAW_SCHEMAS["query_runs"]).parquet(src)
    result = {r.window_start.hour: (r.runs, r.errors, r.avg_latency_sec)
              for r in monitors.stream_query_log_monitor(spark, stream, root).collect()}
    batch = {r.window_start.hour: (r.runs, r.errors, r.avg_latency_sec)
             for r in monitors.hourly_run_health(log).collect()}
    assert result == batch == {10: (3, 1, 3.0), 11: (1, 0, 3.0)}

    lines = spark.createDataFrame([(1, 1, 1, 0), (1, 2, 2, 5), (1, 1, 1, 0), (2, 1, 1, 1)],
                                  RAW_SCHEMAS["order_products_prior"])
    lsrc, lroot = f"{scratch}/lines", f"{scratch}/ingest"
    lines.limit(2).coalesce(1).write.mode("append").parquet(lsrc)
    ls = spark.readStream.schema(RAW_SCHEMAS["order_products_prior"]).parquet(lsrc)
    ingest.ingest_prior_lines(spark, ls, lroot).awaitTermination()
    lines.coalesce(1).write.mode("append").parquet(lsrc)
    ls = spark.readStream.schema(RAW_SCHEMAS["order_products_prior"]).parquet(lsrc)
    ingest.ingest_prior_lines(spark, ls, lroot).awaitTermination()
    store = TableStore(spark, lroot)
    assert sorted(map(tuple, ingest.published(store, ingest.LINES).collect())) == [(1, 1, 1, 0), (2, 1, 1, 1)]
    assert [tuple(r) for r in ingest.published(store, ingest.QUARANTINE).collect()] == [(1, 2, 2, 5)]
