"""Query-log checks on made-up log rows covering each rule's edge cases."""

import datetime

import pytest

from basketlab.operators import audit, evaluation
from basketlab.schemas import RAW_SCHEMAS

T0 = datetime.datetime(2026, 1, 5, 10, 0)


def runs(spark, rows):
    """Log rows (made up for the test): (run_id, question, raw_output, columns, first_row, review_json)."""
    full = [
        (rid, "K01", 1, q, raw, None, cols, first, 1 if first else 0, review, 0.5, T0, T0)
        for rid, q, raw, cols, first, review in rows
    ]
    return spark.createDataFrame(full, RAW_SCHEMAS["query_runs"])


def by_id(df, col):
    return {r.run_id: r[col] for r in df.collect()}


def test_clean_query_log(spark):
    df = runs(spark, [
        (1, "q", "```SQL\nSELECT 1;\n```", [], [], None),
        (2, "q", "  select a from orders ; select 2", [], [], None),
        (3, "q", None, [], [], None),
        (4, "q", "SELECT ';' AS x; DROP", [], [], None),
    ])
    got = by_id(audit.clean_query_log(df), "sql")
    assert got == {1: "SELECT 1;", 2: "select a from orders ;", 3: None, 4: "SELECT ';"}


def test_policy_rules(spark):
    df = runs(spark, [
        (1, "q", "DROP TABLE orders", [], [], None),
        (2, "q", "SELECT 1 FROM orders, other", [], [], None),
        (3, "q", "SELECT 'lemon drop' FROM orders", [], [], None),
        (4, "q", "UNSUPPORTED_QUERY", [], [], None),
        (5, "q", "WITH t AS (SELECT * FROM orders) SELECT * FROM t JOIN users u ON 1=1", [], [], None),
        (6, "q", "SELECT EXTRACT(DOY FROM h.date) FROM holiday_features h", [], [], None),
    ])
    out = {r.run_id: (r.passed, r.rule, list(r.bad_tables)) for r in audit.audit_query_policy(df).collect()}
    assert out[1] == (False, "not_select", [])
    assert out[2] == (True, None, [])
    assert out[3] == (False, "forbidden:DROP", [])
    assert out[4] == (False, "empty", [])
    assert out[5] == (False, "unauthorized_table", ["USERS"])
    assert out[6] == (False, "unauthorized_table", ["H"])


def test_literal_rules(spark):
    df = runs(spark, [
        (1, "q", "SELECT * FROM orders WHERE order_dow IN (0, 7)", [], [], None),
        (2, "q", "SELECT * FROM orders WHERE order_dow BETWEEN 1 AND 9", [], [], None),
        (3, "q", "SELECT * FROM orders WHERE order_hour_of_day < 24 AND order_hour_of_day >= 30", [], [], None),
        (4, "q", "SELECT SUM(product_name), AVG(p.aisle) FROM x WHERE reordered = 2", [], [], None),
        (5, "q", "SELECT * FROM orders WHERE days_since_prior_order = null", [], [], None),
    ])
    got = {k: list(v) for k, v in by_id(audit.audit_query_literals(df), "issues").items()}
    assert got == {
        1: ["order_dow:7"], 2: [], 3: ["order_hour_of_day:24"],
        4: ["reordered:2", "text_aggregate:SUM(product_name)"], 5: ["null_comparison"],
    }


def test_review_verdicts(spark):
    df = runs(spark, [
        (1, "q", "SELECT 1", [], [], "{}"),
        (2, "q", "SELECT 1", [], [], "not json"),
        (3, "q", "SELECT 1", [], [], '```json\n{"passed": true, "issues": ["a", 3, "b"], "confidence": 0.8}\n```'),
        (4, "q", "SELECT 1", [], [], '{"passed": "true", "confidence": "high", "suggestion": 5}'),
        (5, "q", "SELECT 1", [], [], None),
        (6, "q", "SELECT 1", [], [], '{"passed": true, "passed": false}'),
    ])
    out = {r.run_id: (r.parsed, r.passed, list(r.issues), r.confidence, r.suggestion)
           for r in audit.parse_review_verdicts(df).collect()}
    assert out[1] == (True, False, [], 0.0, "")
    assert out[2] == (False, True, [], 0.5, "")
    assert out[3] == (True, True, ["a", "b"], 0.8, "")
    assert out[4] == (True, False, [], None, "")
    assert out[5] == (False, True, [], 0.5, "")
    assert out[6] == (True, False, [], 0.0, "")


@pytest.mark.parametrize("value,passed", [("0.59", True), ("1.5", False), ("59", True), ("101", False),
                                          ("abc", True), (None, True), ("NaN", True)])
def test_plausibility_percent_rescale(spark, value, passed):
    df = runs(spark, [(1, "q", "SELECT 1", ["Reorder_Rate_Pct"], [value], None)])
    assert by_id(audit.check_plausibility(df), "passed") == {1: passed}


def test_plausibility_negative_count(spark):
    df = runs(spark, [(1, "q", "SELECT 1", ["order_count"], ["-1"], None)])
    assert list(by_id(audit.check_plausibility(df), "issues")[1]) == ["range:order_count", "negative:order_count"]


def test_gold_rule_first_match(spark):
    df = runs(spark, [
        (1, "Reorder share and basket size?", "SELECT COUNT(*) FROM x", ["reorder_rate_pct"], ["0.55"], None),
        (2, "What is the weather?", "SELECT 1", [], [], None),
        (3, "Top product list", "SELECT COUNT(*), product_name FROM p ORDER BY 1", ["times_ordered"], ["x"], None),
    ])
    out = {r.run_id: (r.matched_kpi, r.passed, list(r.issues)) for r in audit.check_gold_kpis(df).collect()}
    assert out[1] == ("reorder_rate", False, ["missing:REORDERED"])
    assert out[2] == (None, True, [])
    assert out[3] == ("top_products", False, ["bad_value"])


def test_gold_value_must_be_a_plain_number(spark):
    sql = "SELECT COUNT(*), reordered FROM x"
    df = runs(spark, [(k, "Reorder share?", sql, ["reorder_rate_pct"], [v], None) for k, v in enumerate(["45", "45d", None, "NaN"])])
    assert {k: list(v) for k, v in by_id(audit.check_gold_kpis(df), "issues").items()} == {
        0: [], 1: ["bad_value"], 2: ["bad_value"], 3: ["bad_value"]}


def test_rates_round_exact_ties_to_even(spark):
    counts = [(7, 2000), (5, 2000), (15, 2000), (1, 3), (2, 3), (0, 9), (9, 9), (3, 0)]
    df = spark.createDataFrame(counts, "n BIGINT, total BIGINT").coalesce(1)
    rates = [r[0] for r in df.select(evaluation._rate(df.n, df.total)).collect()]
    assert rates == [0.4, 0.2, 0.8, 33.3, 66.7, 0.0, 100.0, None]


def test_score_answer_partial_column_is_unchecked(spark):
    log = runs(spark, [(1, "q", "SELECT 1 FROM orders", ["order_day"], ["Sunday"], None)])
    cases = spark.createDataFrame(
        [("K01", "single_kpi", "q", "order_count", 1.0, 10.0, False, False)], RAW_SCHEMAS["eval_cases"])
    out = [tuple(r) for r in evaluation.score_answers(log, cases).collect()]
    assert out == [(1, "K01", "single_kpi", True, "unchecked")]


def test_summary_layers(spark):
    df = runs(spark, [
        (1, "q", "SELECT 1 FROM orders", ["x"], ["1"], None),
        (2, "q", "SELECT * FROM orders WHERE order_dow = 9", [], [], None),
        (3, "q", "DELETE FROM orders", [], [], None),
    ])
    out = {r.run_id: (r.all_passed, r.needs_correction) for r in audit.summarize_checks(df).collect()}
    assert out == {1: (True, False), 2: (False, True), 3: (False, False)}
