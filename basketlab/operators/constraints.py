"""Load checks: row counts and the warehouse's NOT NULL, length, domain, key and reference rules.

The raw tables are checked as given, repeats included. Each check is one
aggregate per table (a single scan with conditional counts), then the
per-table rows are unpivoted into one long result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.sources.tables import CORE_TABLES


def _not_null(c: str) -> Column:
    return F.col(c).isNull()


def _longer(c: str, n: int) -> Column:
    return F.col(c).isNotNull() & (F.char_length(c) > n)


def _outside(c: str, lo: int, hi: int) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).between(lo, hi)


def _not_in(c: str, values) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*values)


def domain_rules() -> dict[str, list[tuple[str, Column]]]:
    """Per table, (rule, violation test) in report order. NULL breaks only not_null rules."""
    lines = [
        ("add_to_cart_order_not_null", _not_null("add_to_cart_order")),
        ("reordered_domain", _not_in("reordered", (0, 1))),
    ]
    return {
        "departments": [
            ("department_not_null", _not_null("department")),
            ("department_length", _longer("department", 100)),
        ],
        "aisles": [
            ("aisle_not_null", _not_null("aisle")),
            ("aisle_length", _longer("aisle", 100)),
        ],
        "products": [
            ("product_name_not_null", _not_null("product_name")),
            ("product_name_length", _longer("product_name", 200)),
            ("aisle_id_not_null", _not_null("aisle_id")),
            ("department_id_not_null", _not_null("department_id")),
        ],
        "shop_orders": [
            ("user_id_not_null", _not_null("user_id")),
            ("order_number_not_null", _not_null("order_number")),
            ("eval_set_not_null", _not_null("eval_set")),
            ("eval_set_length", _longer("eval_set", 10)),
            ("eval_set_domain", _not_in("eval_set", ("prior", "train", "test"))),
            ("order_dow_range", _outside("order_dow", 0, 6)),
            ("order_hour_range", _outside("order_hour_of_day", 0, 23)),
        ],
        "order_products_prior": lines,
        "order_products_train": lines,
        "food_facts": [
            ("nutrition_grade_domain", _not_in("nutrition_grade_fr", ("a", "b", "c", "d", "e"))),
        ],
    }


def _unpivot_counts(table: str, df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    counts = df.agg(*[F.count_if(test).alias(rule) for rule, test in rules])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule, _ in rules
    ]))
    return counts.select(F.lit(table).alias("table_name"), stacked.alias("_r")).select(
        "table_name", "_r.rule", "_r.violations"
    )


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for every rule of every given table, zeros included."""
    rules = domain_rules()
    parts = [_unpivot_counts(t, tables[t], rules[t]) for t in rules if t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PRIMARY_KEYS = {
    "departments": ("department_id",),
    "aisles": ("aisle_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_products_prior": ("order_id", "product_id"),
    "order_products_train": ("order_id", "product_id"),
}


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: key values held by more than one row, and rows beyond one per key.

    Rows with a NULL key part are left out.
    """
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        df = tables[table]
        non_null = df.where(F.lit(True) if not keys else
                            F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
        per_key = non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(
            F.lit(table).alias("table_name"),
            F.count_if(F.col("_n") > 1).alias("duplicated_keys"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("extra_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# (child table, child column, parent table, parent column), in report order.
FOREIGN_KEYS = (
    ("products", "aisle_id", "aisles", "aisle_id"),
    ("products", "department_id", "departments", "department_id"),
    ("order_products_prior", "order_id", "shop_orders", "order_id"),
    ("order_products_train", "order_id", "shop_orders", "order_id"),
    ("order_products_prior", "product_id", "products", "product_id"),
    ("order_products_train", "product_id", "products", "product_id"),
)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows and distinct orphan values for each foreign key.

    The child is counted per value before the anti-join, so a hot value is
    one row by the time it is shuffled.
    """
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        per_value = (
            tables[child].where(F.col(ccol).isNotNull())
            .groupBy(F.col(ccol).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        )
        parent_values = tables[parent].select(F.col(pcol).alias("_v")).distinct()
        orphans = per_value.join(parent_values, "_v", "left_anti")
        parts.append(orphans.agg(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_values"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each core table as given, repeats counted."""
    parts = [
        tables[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in CORE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
