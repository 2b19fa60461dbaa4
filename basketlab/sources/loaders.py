"""Load rules for the nutrition export and the holiday file.

These are transforms from the raw DataFrame to the warehouse table; the jobs in
``basketlab.plans.loading`` write their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The nutrition columns kept in product_enriched, in table order.
NUTRITION_COLUMNS = (
    "code", "product_name", "categories_en", "main_category_en", "energy_100g",
    "fat_100g", "saturated_fat_100g", "carbohydrates_100g", "sugars_100g",
    "fiber_100g", "proteins_100g", "salt_100g", "sodium_100g",
    "nutrition_grade_fr", "ingredients_text", "labels_en", "countries_en",
)
DEFAULT_COUNTRY = "United States"


def normalise_header(name: str) -> str:
    """Header as stored in the warehouse: trimmed, lower-cased, spaces as '_'."""
    return name.strip().lower().replace(" ", "_")


def product_enriched(food_facts: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Rows of the nutrition export that have a name and list ``country``.

    The country test is a case-sensitive substring test; a NULL country list
    fails. Raw TSV headers use '-' where the table uses '_'.
    """
    renamed = food_facts.toDF(*[c.replace("-", "_") for c in food_facts.columns])
    return (
        renamed.select(*NUTRITION_COLUMNS)
        .where(F.col("product_name").isNotNull() & F.col("countries_en").contains(country))
    )


def holiday_features(holiday_dates: DataFrame) -> DataFrame:
    """Holidays with normalised headers and ISO dates; rows whose date does not parse are dropped."""
    df = holiday_dates.toDF(*[normalise_header(c) for c in holiday_dates.columns])
    parsed = df.withColumn("date", F.try_to_date(F.col("date").cast("string"), "yyyy-MM-dd"))
    return parsed.where(F.col("date").isNotNull()).select(
        "date", "holiday", "weekday", "month", "day", "year"
    )
