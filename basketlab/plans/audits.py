"""Query-log audits and benchmark evaluation jobs over the logged runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import audit, evaluation
from basketlab.session import run_dir
from basketlab.sources.exports import export_json_lines
from basketlab.sources.store import TableStore
from basketlab.sources.tables import read_table


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_runs")


def _cases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eval_cases")


def clean_query_log(spark: SparkSession, folder: str) -> DataFrame:
    return audit.clean_query_log(_runs(spark, folder))


def audit_query_policy(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_query_policy(_runs(spark, folder))


def audit_query_literals(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_query_literals(_runs(spark, folder))


def parse_review_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.parse_review_verdicts(_runs(spark, folder))


def check_plausibility(spark: SparkSession, folder: str) -> DataFrame:
    return audit.check_plausibility(_runs(spark, folder))


def check_gold_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return audit.check_gold_kpis(_runs(spark, folder))


def summarize_checks(spark: SparkSession, folder: str) -> DataFrame:
    return audit.summarize_checks(_runs(spark, folder))


def validate_query_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run every checking layer over the log, write the per-layer verdicts and the
    per-run summary, and return the summary as written."""
    store = TableStore(spark, run_dir(spark, "validation"))
    layers = audit.layer_verdicts(_runs(spark, folder))
    store.write("verdicts", audit.verdicts_long(layers))
    store.write("run_summary", audit.summarize_layers(layers))
    return store.read("run_summary")


def score_answers(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.score_answers(_runs(spark, folder), _cases(spark, folder))


def score_refusals(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.score_refusals(_runs(spark, folder), _cases(spark, folder))


def evaluation_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.evaluation_by_category(_runs(spark, folder), _cases(spark, folder))


def evaluation_overall(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.evaluation_overall(_runs(spark, folder), _cases(spark, folder))


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every benchmark run, write the scored runs as JSON Lines and the report as
    JSON, and return the report read back."""
    runs, cases = _runs(spark, folder), _cases(spark, folder)
    out = run_dir(spark, "evaluation")
    scores = evaluation.score_answers(runs, cases).unionByName(evaluation.score_refusals(runs, cases))
    export_json_lines(scores, f"{out}/scored_runs")
    report = evaluation.evaluation_report(runs, cases)
    return export_json_lines(report, f"{out}/report")


def export_scores_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scored benchmark runs as JSON Lines and return them read back."""
    runs, cases = _runs(spark, folder), _cases(spark, folder)
    scores = evaluation.score_answers(runs, cases).unionByName(evaluation.score_refusals(runs, cases))
    return export_json_lines(scores, f"{run_dir(spark, 'exports')}/scores")
