"""Streams that add each key once over all their parts."""

import datetime

from basketlab.plans import streams
from basketlab.schemas import RAW_SCHEMAS
from basketlab.sources.store import TableStore
from basketlab.streaming import ingest
from basketlab.streaming.parts import add_part, published


def test_a_part_holds_only_keys_that_no_earlier_part_has(spark, scratch):
    store = TableStore(spark, scratch)
    batches = [
        [(1, 1, 10), (1, 1, 10), (None, 2, 11)],
        [(1, 1, 12), (None, 2, 13), (None, 3, 14), (5, 1, 15)],
        [(5, 1, 16), (1, 2, 17)],
    ]
    for batch_id in (0, 1, 1, 2):  # the second batch is replayed
        rows = spark.createDataFrame(batches[batch_id], "a long, b long, c long")
        add_part(store, "t", batch_id, rows, ["a", "b"])
    assert sorted(published(store, "t").collect(), key=str) == sorted(
        [(1, 1, 10), (None, 2, 11), (None, 3, 14), (5, 1, 15), (1, 2, 17)], key=str)
    assert sorted(published(store, "t", before=1).collect(), key=str) == [(1, 1, 10), (None, 2, 11)]


def test_streams_keep_no_keys_in_memory(spark, scratch):
    spark.createDataFrame([(1, 1, 1, 0), (1, 1, 1, 0)], RAW_SCHEMAS["order_products_prior"]).write.parquet(f"{scratch}/in")
    lines = spark.readStream.schema(RAW_SCHEMAS["order_products_prior"]).parquet(f"{scratch}/in")
    query = ingest.ingest_prior_lines(spark, lines, f"{scratch}/out")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    assert published(TableStore(spark, f"{scratch}/out"), ingest.LINES).count() == 1


def test_scores_count_a_run_once_though_its_copies_arrive_apart(spark, scratch):
    t = datetime.datetime(2026, 1, 5, 10, 30)
    run = (1, "K1", 1, "q", "SELECT 1", None, ["n"], ["5"], 1, None, 1.0, t, t)  # a made-up log row
    case = ("K1", "kpi", "q", "n", 1.0, 9.0, False, False)  # and a made-up case
    spark.createDataFrame([case], RAW_SCHEMAS["eval_cases"]).write.parquet(f"{scratch}/eval_cases.parquet")
    for _ in range(2):
        spark.createDataFrame([run], RAW_SCHEMAS["query_runs"]).write.mode("append").parquet(f"{scratch}/query_runs.parquet")
        rows = streams.stream_eval_scores(spark, scratch).collect()
        assert [(r.category, r.total, r.correct) for r in rows] == [("kpi", 1, 1)]
        health = streams.stream_query_log_monitor(spark, scratch).collect()
        assert [(r.runs, r.errors, r.avg_latency_sec) for r in health] == [(1, 0, 1.0)]
