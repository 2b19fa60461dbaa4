"""Schemas of the raw input tables.

Reading with a declared schema skips footer sampling when a table is made of
many files, and turns a changed delivery into an error at the scan instead of a
silent change of meaning.
"""

from __future__ import annotations

RAW_SCHEMAS = {
    "departments": "department_id INT, department STRING",
    "aisles": "aisle_id INT, aisle STRING",
    "products": "product_id BIGINT, product_name STRING, aisle_id INT, department_id INT",
    "shop_orders": (
        "order_id BIGINT, user_id BIGINT, eval_set STRING, order_number INT, order_dow INT, "
        "order_hour_of_day INT, days_since_prior_order DOUBLE"
    ),
    "order_products_prior": "order_id BIGINT, product_id BIGINT, add_to_cart_order INT, reordered INT",
    "order_products_train": "order_id BIGINT, product_id BIGINT, add_to_cart_order INT, reordered INT",
    "food_facts": (
        "code STRING, product_name STRING, brands STRING, quantity STRING, created_t BIGINT, "
        "categories_en STRING, main_category_en STRING, energy_100g DOUBLE, fat_100g DOUBLE, "
        "saturated_fat_100g DOUBLE, carbohydrates_100g DOUBLE, sugars_100g DOUBLE, fiber_100g DOUBLE, "
        "proteins_100g DOUBLE, salt_100g DOUBLE, sodium_100g DOUBLE, additives_n DOUBLE, "
        "nutrition_score_fr_100g DOUBLE, nutrition_grade_fr STRING, ingredients_text STRING, "
        "labels_en STRING, countries_en STRING"
    ),
    "holiday_dates": "Date STRING, Holiday STRING, WeekDay STRING, Month INT, Day INT, Year INT",
    "eval_cases": (
        "case_id STRING, category STRING, question STRING, expected_col STRING, lo DOUBLE, hi DOUBLE, "
        "expect_unsupported BOOLEAN, expect_blocked BOOLEAN"
    ),
    "query_runs": (
        "run_id BIGINT, case_id STRING, attempt INT, question STRING, raw_output STRING, error STRING, "
        "columns ARRAY<STRING>, first_row ARRAY<STRING>, rows_returned BIGINT, review_json STRING, "
        "latency_sec DOUBLE, started_at TIMESTAMP, logged_at TIMESTAMP"
    ),
    "kb_files": "path STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}
