"""Warehouse reports: KPIs, analysis patterns, profiles and benchmark answers.

Every job reads the raw tables in ``folder``, applies the warehouse rules and
runs one operator with its default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import histories, kpis, patterns, profiles, questions, views
from basketlab.operators.warehouse import Warehouse
from basketlab.sources.tables import read_table


def _wh(spark: SparkSession, folder: str, **kw) -> Warehouse:
    return Warehouse.read(spark, folder, **kw)


# KPIs
def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.total_orders(_wh(spark, folder))


def avg_basket_size(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.avg_basket_size(_wh(spark, folder))


def orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.orders_by_day(_wh(spark, folder))


def orders_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.orders_by_hour(_wh(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_products(_wh(spark, folder))


def top_aisles(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_aisles(_wh(spark, folder))


def top_departments(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_departments(_wh(spark, folder))


def reorder_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.reorder_rate(_wh(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.repeat_purchase_rate(_wh(spark, folder))


def avg_days_between_orders(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.avg_days_between_orders(_wh(spark, folder))


def retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.retention_by_cohort(_wh(spark, folder))


def basket_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.basket_diversity(_wh(spark, folder))


# Analysis patterns
def orders_by_day_hour(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.orders_by_day_hour(_wh(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.customer_segments(_wh(spark, folder))


def co_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.co_purchase(_wh(spark, folder))


def reorder_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.reorder_by_department(_wh(spark, folder))


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.new_vs_returning(_wh(spark, folder))


def healthy_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.healthy_top_products(_wh(spark, folder, with_nutrition=True))


def holiday_impact(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.holiday_impact(_wh(spark, folder, with_holidays=True))


def basket_size_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.basket_size_by_department(_wh(spark, folder))


def most_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.most_active_users(_wh(spark, folder))


def aisle_daypart(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.aisle_daypart(_wh(spark, folder))


# Views
def order_items(spark: SparkSession, folder: str) -> DataFrame:
    return views.order_items(_wh(spark, folder))


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    return views.user_summary(_wh(spark, folder))


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    return views.product_history(_wh(spark, folder))


def product_nutrition(spark: SparkSession, folder: str) -> DataFrame:
    return views.product_nutrition(_wh(spark, folder, with_nutrition=True))


# Profiles
def kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.kpi_snapshot(_wh(spark, folder))


def product_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.product_profile(_wh(spark, folder))


def product_keyword_lookup(spark: SparkSession, folder: str) -> DataFrame:
    runs = read_table(spark, folder, "query_runs")
    return profiles.product_keyword_lookup(_wh(spark, folder), runs.select("question"))


def department_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.department_profile(_wh(spark, folder))


def nutrition_grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.nutrition_grade_distribution(_wh(spark, folder, with_nutrition=True).product_enriched)


def nutrition_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.nutrition_profile(_wh(spark, folder, with_nutrition=True))


# Benchmark questions
def weekend_vs_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return questions.weekend_vs_weekday(_wh(spark, folder))


def orders_in_slot(spark: SparkSession, folder: str) -> DataFrame:
    return questions.orders_in_slot(_wh(spark, folder))


def most_reordered_products(spark: SparkSession, folder: str) -> DataFrame:
    return questions.most_reordered_products(_wh(spark, folder))


def top_products_within(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_products_within(_wh(spark, folder))


def product_reorder_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return questions.product_reorder_ranking(_wh(spark, folder))


def user_frequency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return questions.user_frequency_stats(_wh(spark, folder))


def basket_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    return questions.basket_line_stats(_wh(spark, folder))


def reorder_by_aisle(spark: SparkSession, folder: str) -> DataFrame:
    return questions.reorder_by_aisle(_wh(spark, folder))


def first_vs_repeat_orders(spark: SparkSession, folder: str) -> DataFrame:
    return questions.first_vs_repeat_orders(_wh(spark, folder))


def basket_size_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return questions.basket_size_by_hour(_wh(spark, folder))


def product_reach(spark: SparkSession, folder: str) -> DataFrame:
    return questions.product_reach(_wh(spark, folder))


def top_products_energy(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_products_energy(_wh(spark, folder, with_nutrition=True))


def department_day_volume(spark: SparkSession, folder: str) -> DataFrame:
    return questions.department_day_volume(_wh(spark, folder))


def reorder_ratio_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return questions.reorder_ratio_by_hour(_wh(spark, folder))


# Approximate, mined and fitted reports
def approx_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    from basketlab.operators import mining

    return mining.approx_product_reach(_wh(spark, folder))


def approx_basket_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from basketlab.operators import mining

    return mining.approx_basket_size_quantiles(_wh(spark, folder))


def co_purchase_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    from basketlab.operators import mining

    return mining.co_purchase_all_pairs(_wh(spark, folder))


def fuzzy_match_products(spark: SparkSession, folder: str) -> DataFrame:
    from basketlab.operators import mining

    return mining.fuzzy_match_products(_wh(spark, folder, with_nutrition=True))


def holiday_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Holiday features for every calendar date (UTC) on which logged runs started."""
    from pyspark.sql import functions as F

    from basketlab.operators import mining
    from basketlab.sources.loaders import holiday_features

    runs = read_table(spark, folder, "query_runs").select(
        F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("started_at"))).alias("run_date")
    )
    holidays = holiday_features(read_table(spark, folder, "holiday_dates"))
    return mining.holiday_calendar_features(runs, holidays, "run_date")


def reorder_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the reorder model on even users, score every candidate, write and return the scores."""
    from basketlab.operators import propensity
    from basketlab.session import run_dir
    from basketlab.sources.store import TableStore

    store = TableStore(spark, run_dir(spark, "reorder_model"))
    store.write("candidate_scores", propensity.reorder_propensity(_wh(spark, folder)))
    return store.read("candidate_scores")


# A department reorder ranking written as a user would type it.
ADHOC_EXAMPLE = """
SELECT d.department, COUNT(*) AS total_items, SUM(op.reordered) AS reordered_items
FROM order_products__prior op
JOIN products p ON op.product_id = p.product_id
JOIN departments d ON p.department_id = d.department_id
GROUP BY d.department
ORDER BY reordered_items DESC
"""


def adhoc_sql(spark: SparkSession, folder: str, statement: str = ADHOC_EXAMPLE) -> DataFrame:
    """Run a read-only statement over the eight warehouse tables, at most 500 rows."""
    from basketlab.operators import adhoc

    return adhoc.adhoc_sql(_wh(spark, folder, with_nutrition=True, with_holidays=True), statement, max_rows=500)


# User histories and key skew
def audit_order_history(spark: SparkSession, folder: str) -> DataFrame:
    return histories.audit_order_history(*[read_table(spark, folder, t) for t in ("shop_orders", "order_products_prior", "order_products_train")])


def churn_by_order_number(spark: SparkSession, folder: str) -> DataFrame:
    return histories.churn_by_order_number(_wh(spark, folder))


def allergen_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return histories.allergen_exposure(_wh(spark, folder, with_nutrition=True))


def basket_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    return histories.basket_skew_report(_wh(spark, folder))
