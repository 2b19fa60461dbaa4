"""Loading jobs: the core warehouse (resumable), nutrition and holiday tables, and
order increments merged by key.

Every job checks that its inputs exist before writing anything (building the
input DataFrames lists their files), and publishes through a ``TableStore`` so
that a stopped job never leaves a half-written table visible.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.quarantine import classify_lines, classify_orders, classify_products
from basketlab.operators.warehouse import ORDER_COLUMNS, order_rules
from basketlab.session import run_dir, shared_dir
from basketlab.sources.loaders import holiday_features, product_enriched
from basketlab.sources.store import TableStore
from basketlab.sources.tables import CORE_TABLES, RawTables, read_table

# Warehouse table name for each raw core table, in load order: dimensions before facts.
WAREHOUSE_NAMES = {
    "departments": "departments",
    "aisles": "aisles",
    "products": "products",
    "shop_orders": "orders",
    "order_products_prior": "order_products_prior",
    "order_products_train": "order_products_train",
}
REPORT_SCHEMA = "table_name STRING, row_count BIGINT, rejected_count BIGINT"


def stable_root(spark: SparkSession, job: str, folder: str) -> str:
    """A folder below the shared folder that is the same for every run over ``folder``."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/basketlab/{job}/{key}"


def input_version(raw: RawTables) -> str:
    """A name for the exact input files: it changes when a file is added, removed or rewritten."""
    m = "_metadata"
    files = reduce(DataFrame.unionByName, [
        df.select(f"{m}.file_path", f"{m}.file_size", f"{m}.file_modification_time").distinct() for df in raw.as_dict().values()
    ])
    mark = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(mark)).first()
    return hashlib.sha1(f"{count} {total}".encode()).hexdigest()[:16]


def _write_split(store: TableStore, table: str, classified: DataFrame) -> None:
    """Write kept rows as ``table`` and rejected rows as ``quarantine_<table>``.

    The classified rows feed two writes, so they are persisted (memory, then
    disk) and computed once; a lost executor's blocks are recomputed from
    lineage, which is deterministic.
    """
    targets = [t for t in (table, f"quarantine_{table}") if not store.has(t)]
    if not targets:
        return
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if table in targets:
            store.write(table, classified.where(F.col("rule").isNull()).drop("rule"))
        if f"quarantine_{table}" in targets:
            store.write(f"quarantine_{table}", classified.where(F.col("rule").isNotNull()))
    finally:
        classified.unpersist()


def load_core(raw: RawTables, store: TableStore) -> DataFrame:
    """Load the six core tables into ``store``, skipping tables already committed there.

    Facts are checked against the committed dimension and order tables, so a
    restart that finds them committed uses exactly the rows an uninterrupted
    run would have used.
    """
    for name in ("departments", "aisles"):
        if not store.has(name):
            store.write(name, getattr(raw, name).distinct())
    _write_split(store, "products", classify_products(
        raw.products, store.read("aisles"), store.read("departments")))
    _write_split(store, "orders", classify_orders(raw.shop_orders))
    for raw_name in ("order_products_prior", "order_products_train"):
        _write_split(store, raw_name, classify_lines(
            getattr(raw, raw_name),
            store.read("orders").select("order_id"),
            store.read("products").select("product_id"),
        ))
    return load_report(store)


def load_report(store: TableStore) -> DataFrame:
    """(table_name, row_count, rejected_count) from the commit markers."""
    committed = store.committed()
    rows = []
    for raw_name in CORE_TABLES:
        table = WAREHOUSE_NAMES[raw_name]
        quarantine = committed.get(f"quarantine_{table}")
        rows.append((table, committed[table][1], quarantine[1] if quarantine else 0))
    return store.spark.createDataFrame(rows, REPORT_SCHEMA)


def load_core_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw core tables in ``folder`` into a new warehouse folder and report row counts."""
    raw = RawTables.read(spark, folder)
    return load_core(raw, TableStore(spark, run_dir(spark, "warehouse")))


def core_store(spark: SparkSession, folder: str) -> TableStore:
    """The stored warehouse of the present files of ``folder``, as ``resume_core_load`` fills it."""
    version = input_version(RawTables.read(spark, folder))
    return TableStore(spark, f"{stable_root(spark, 'warehouse', folder)}/{version}")


def resume_core_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load (or finish loading) the warehouse for the present files of ``folder``.

    Run it again after any stop: committed tables are skipped and the rest
    are written, so the final tables equal one uninterrupted load. New or
    changed input files start a load of their own.
    """
    return load_core(RawTables.read(spark, folder), core_store(spark, folder))


def load_food_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write product_enriched from the raw nutrition export; a rerun replaces the table."""
    store = TableStore(spark, stable_root(spark, "enrichment", folder))
    store.write("product_enriched", product_enriched(read_table(spark, folder, "food_facts")))
    return store.read("product_enriched")


def load_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Write holiday_features from the raw holiday file; a rerun replaces the table."""
    store = TableStore(spark, stable_root(spark, "enrichment", folder))
    store.write("holiday_features", holiday_features(read_table(spark, folder, "holiday_dates")))
    return store.read("holiday_features")


def merge_by_key(current: DataFrame | None, increment: DataFrame, key: str) -> DataFrame:
    """Upsert: rows of ``current`` whose key is not in ``increment``, plus the increment.

    Repeated identical rows in the increment collapse to one. Both sides are
    shuffled on the key once; the anti-join and the union keep that layout.
    """
    incoming = increment.distinct()
    if current is None:
        return incoming
    kept = current.join(incoming.select(key).distinct(), key, "left_anti")
    return kept.unionByName(incoming)


def merge_orders_increment(store: TableStore, increment: DataFrame) -> int:
    """Merge one delivery of order rows into the store's orders table by order_id.

    Only rows with day 0-6 and hour 0-23 are merged. Each merge commits a new
    version of the table, so a merge stopped half-way leaves the previous
    version in place, and merging the same delivery again changes nothing.
    Returns the row count of the new version.
    """
    current = store.read("orders") if store.has("orders") else None
    rows = increment.select(*ORDER_COLUMNS).where(order_rules())
    return store.write("orders", merge_by_key(current, rows, "order_id"))
