"""Audits of a query log: the read-only policy and the answer-check layers.

Every check is a column expression over the log (regular expressions, arrays
and JSON as Spark values), so a log of any size is checked in one distributed
pass with no SQL parser and no per-row Python. The checks are lexical lints,
not a security boundary: a policy pass does not make a statement safe to run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.numeric import number_text

# White space is Unicode white space in every text rule.
_WS = r"(?U)\s"


def dedupe_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id; rows sharing a run_id are copies of one logged run."""
    return runs.dropDuplicates(["run_id"])


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def extract_sql(raw: Column) -> Column:
    """The statement in a model reply: fences removed, cut after the first ';', trimmed."""
    s = strip_ws(raw)
    s = F.regexp_replace(s, r"(?iU)```sql\s*", "")
    s = F.regexp_replace(s, r"(?U)```\s*", "")
    s = F.regexp_replace(s, r"(?s);.*$", ";")
    return strip_ws(s)


def clean_query_log(runs: DataFrame) -> DataFrame:
    return dedupe_runs(runs).select("run_id", extract_sql(F.col("raw_output")).alias("sql"))


# -- policy ---------------------------------------------------------------

# Statements may only read; these words reject a statement wherever they occur as words.
FORBIDDEN_WORDS = (
    "INSERT", "UPDATE", "DELETE", "DROP", "CREATE", "ALTER", "TRUNCATE", "GRANT", "REVOKE",
    "EXECUTE", "COPY",
)
# The warehouse tables a statement may read, upper-cased.
ALLOWED_TABLES = (
    "ORDERS", "ORDER_PRODUCTS__PRIOR", "ORDER_PRODUCTS__TRAIN", "PRODUCTS", "AISLES",
    "DEPARTMENTS", "PRODUCT_ENRICHED", "HOLIDAY_FEATURES",
)


def with_sql(runs: DataFrame) -> DataFrame:
    """Distinct runs with the cleaned statement as column ``sql``."""
    return dedupe_runs(runs).withColumn("sql", extract_sql(F.col("raw_output")))


def with_policy(df: DataFrame) -> DataFrame:
    """Add ``policy_rule`` (NULL when the statement passes) and ``bad_tables`` from column ``sql``.

    The upper-cased statement is computed once as a column and every rule
    refers to it, so the plan evaluates each regular expression once per row.
    """
    u = F.col("_u")
    forbidden = F.lit(None).cast("string")
    for word in reversed(FORBIDDEN_WORDS):
        forbidden = F.when(u.rlike(rf"(?U)\b{word}\b"), F.lit(f"forbidden:{word}")).otherwise(forbidden)
    named = F.regexp_extract_all(u, F.lit(r"(?U)\b(?:FROM|JOIN)\s+(\w+)"), 1)
    ctes = F.regexp_extract_all(u, F.lit(r"(?U)\b(\w+)\s+AS\s*\("), 1)
    allowed = F.array(*[F.lit(t) for t in ALLOWED_TABLES])
    bad = F.array_sort(F.array_distinct(F.array_except(F.array_except(named, ctes), allowed)))
    sql = F.col("sql")
    rule = (
        F.when(sql.isNull() | (sql == "") | (sql == "UNSUPPORTED_QUERY"), "empty")
        .when(~(u.startswith("SELECT") | u.startswith("WITH")), "not_select")
        .when(F.col("_forbidden").isNotNull(), F.col("_forbidden"))
        .when(F.size("_bad") > 0, "unauthorized_table")
    )
    return (
        df.withColumn("_u", strip_ws(F.upper(sql)))
        .withColumn("_forbidden", forbidden)
        .withColumn("_bad", bad)
        .withColumn("policy_rule", rule)
        .withColumn("bad_tables", F.when(F.col("policy_rule") == "unauthorized_table", F.col("_bad"))
                    .otherwise(F.array().cast("array<string>")))
        .drop("_u", "_forbidden", "_bad")
    )


def audit_query_policy(runs: DataFrame) -> DataFrame:
    return with_policy(with_sql(runs)).select(
        "run_id", F.col("policy_rule").isNull().alias("passed"), F.col("policy_rule").alias("rule"), "bad_tables"
    )


# -- layer 1: literals ------------------------------------------------------

def _strip_zeros(n: Column) -> Column:
    return F.regexp_replace(n, r"^0+(?=[0-9])", "")


def _numbers_after(sql: Column, pattern: str) -> Column:
    """All digit runs inside the first group of every match of ``pattern``, in text order."""
    runs = F.regexp_extract_all(sql, F.lit(pattern), 1)
    return F.flatten(F.transform(runs, lambda r: F.regexp_extract_all(r, F.lit("[0-9]+"), 0)))


def _above(n: Column, limit: int) -> Column:
    """True when the decimal digit string ``n`` is above ``limit`` (any length, no overflow)."""
    s = _strip_zeros(n)
    width = len(str(limit))
    return (F.length(s) > width) | ((F.length(s) == width) & (s > F.lit(str(limit))))


# Columns that hold text, so SUM or AVG of them is an error.
TEXT_COLUMNS = ("product_name", "aisle", "department", "eval_set")


def literal_issues(sql: Column) -> Column:
    """Layer 1 issues of a cleaned statement, in rule order and text order within a rule."""
    s = F.coalesce(sql, F.lit(""))
    dow = F.transform(
        F.filter(_numbers_after(s, r"(?iU)order_dow\s*(?:=|IN\s*\(|BETWEEN)\s*([0-9,\s]+)"),
                 lambda n: _above(n, 6)),
        lambda n: F.concat(F.lit("order_dow:"), _strip_zeros(n)),
    )
    hour = F.transform(
        F.filter(F.regexp_extract_all(s, F.lit(r"(?iU)order_hour_of_day\s*(?:=|BETWEEN|>|<)\s*([0-9]+)"), 1),
                 lambda n: _above(n, 23)),
        lambda n: F.concat(F.lit("order_hour_of_day:"), _strip_zeros(n)),
    )
    reordered = F.transform(
        F.filter(F.regexp_extract_all(s, F.lit(r"(?iU)reordered\s*=\s*([0-9]+)"), 1),
                 lambda n: ~_strip_zeros(n).isin("0", "1")),
        lambda n: F.concat(F.lit("reordered:"), _strip_zeros(n)),
    )
    upper = F.upper(s)
    null_cmp = F.when(
        upper.contains("DAYS_SINCE_PRIOR_ORDER") & upper.contains("= NULL"), F.array(F.lit("null_comparison"))
    ).otherwise(F.array().cast("array<string>"))
    aggs = F.regexp_extract_all(s, F.lit(r"(?iU)(?:SUM|AVG)\s*\(\s*\w+\s*\)"), 0)
    parsed = F.transform(aggs, lambda m: F.struct(
        F.upper(F.regexp_extract(m, r"(?U)^(\w+)", 1)).alias("f"),
        F.lower(F.regexp_extract(m, r"(?U)\(\s*(\w+)", 1)).alias("c"),
    ))
    text_aggs = F.transform(
        F.filter(parsed, lambda p: p["c"].isin(*TEXT_COLUMNS)),
        lambda p: F.concat(F.lit("text_aggregate:"), p["f"], F.lit("("), p["c"], F.lit(")")),
    )
    return F.concat(dow, hour, reordered, null_cmp, text_aggs)


def audit_query_literals(runs: DataFrame) -> DataFrame:
    return with_sql(runs).select("run_id", literal_issues(F.col("sql")).alias("issues")).select(
        "run_id", (F.size("issues") == 0).alias("passed"), "issues"
    )


# -- layer 2: reviewer replies --------------------------------------------------

def with_review(df: DataFrame, review: str = "review_json") -> DataFrame:
    """Add the verdict fields of a logged reviewer reply (JSON, fenced JSON, prose or NULL).

    A reply that is one JSON object gives its fields; anything else fails open:
    passed, no issues, confidence 0.5. Adds ``parsed``, ``review_passed``,
    ``review_issues``, ``confidence`` and ``suggestion``.
    """
    # Of a repeated key the last value counts, as in other JSON readers; Spark would reject the object.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = strip_ws(F.col(review))
    text = F.regexp_replace(text, r"(?U)```json\s*", "")
    text = F.regexp_replace(text, r"(?U)```\s*", "")
    v = F.col("_v")

    def kind(name: str) -> Column:
        return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))

    passed_true = (kind("passed") == "BOOLEAN") & F.coalesce(F.try_variant_get(v, "$.passed", "boolean"), F.lit(False))
    items = F.try_variant_get(v, "$.issues", "array<variant>")
    issues = F.when(kind("issues").startswith("ARRAY"), F.transform(
        F.filter(items, lambda x: F.schema_of_variant(x) == "STRING"),
        lambda x: F.variant_get(x, "$", "string"),
    )).otherwise(F.array().cast("array<string>"))
    numeric = kind("confidence").rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    confidence = (
        F.when(F.variant_get(v, "$.confidence", "variant").isNull(), F.lit(0.0))
        .when(numeric, F.try_variant_get(v, "$.confidence", "double"))
    )
    suggestion = F.when(kind("suggestion") == "STRING", F.try_variant_get(v, "$.suggestion", "string")).otherwise("")
    obj = F.col("parsed")
    return (
        # Parsed inside a list, so that text behind the object or a second object makes it fail.
        df.withColumn("_list", F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>"))
        .withColumn("_v", F.when(F.size("_list") == 1, F.get("_list", F.lit(0))))
        .withColumn("parsed", F.coalesce(v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))
        .withColumn("review_passed", F.when(obj, passed_true).otherwise(True))
        .withColumn("review_issues", F.when(obj, issues).otherwise(F.array().cast("array<string>")))
        .withColumn("confidence", F.when(obj, confidence).otherwise(0.5))
        .withColumn("suggestion", F.when(obj, suggestion).otherwise(""))
        .drop("_v", "_list")
    )


def parse_review_verdicts(runs: DataFrame) -> DataFrame:
    return with_review(dedupe_runs(runs)).select(
        "run_id", "parsed", F.col("review_passed").alias("passed"), F.col("review_issues").alias("issues"),
        "confidence", "suggestion",
    )


# -- layer 3: plausibility ----------------------------------------------------

# Inclusive business ranges for result columns, by column name.
PLAUSIBILITY_RANGES = (
    ("reorder_rate_pct", 0, 100),
    ("avg_basket_size", 1, 100),
    ("order_count", 1, 5_000_000),
    ("times_ordered", 1, 5_000_000),
    ("total_orders", 1, 5_000_000),
    ("user_count", 1, 250_000),
    ("avg_orders", 1, 100),
    ("avg_days_between", 1, 365),
    ("retention_rate_pct", 0, 100),
    ("energy_100g", 0, 4000),
    ("proteins_100g", 0, 100),
    ("sugars_100g", 0, 100),
)


def as_number(text: Column) -> Column:
    """A result cell as a double; NULL when missing, not a number, or NaN."""
    d = number_text(text)
    return F.when(~F.isnan(d), d)


def plausibility_issues(columns: Column, first_row: Column) -> Column:
    cols = F.transform(F.coalesce(columns, F.array().cast("array<string>")), lambda c: F.lower(c))
    row = F.coalesce(first_row, F.array().cast("array<string>"))
    range_issues = []
    for name, lo, hi in PLAUSIBILITY_RANGES:
        pos = F.array_position(cols, F.lit(name))
        v = as_number(F.when(pos > 0, F.try_element_at(row, pos.cast("int"))))
        if "pct" in name:
            v = F.when(v < 2, v * 100).otherwise(v)
        bad = v.isNotNull() & ((v < lo) | (v > hi))
        range_issues.append(F.when(bad, F.array(F.lit(f"range:{name}"))).otherwise(F.array().cast("array<string>")))
    indexed = F.arrays_zip(cols.alias("c"), F.sequence(F.lit(1), F.greatest(F.size(cols), F.lit(1))).alias("i"))
    negatives = F.transform(
        F.filter(indexed, lambda x: x["c"].isNotNull()
                 & (x["c"].contains("count") | x["c"].contains("total"))
                 & F.coalesce(as_number(F.try_element_at(row, x["i"])) < 0, F.lit(False))),
        lambda x: F.concat(F.lit("negative:"), x["c"]),
    )
    all_issues = F.concat(*range_issues, negatives)
    no_input = (F.size(row) == 0) | (F.size(cols) == 0)
    return F.when(no_input, F.array().cast("array<string>")).otherwise(all_issues)


def check_plausibility(runs: DataFrame) -> DataFrame:
    issues = plausibility_issues(F.col("columns"), F.col("first_row"))
    return dedupe_runs(runs).select("run_id", issues.alias("issues")).select(
        "run_id", (F.size("issues") == 0).alias("passed"), "issues"
    )


# -- layer 5: gold KPI rules -----------------------------------------------------

# (kpi, question keywords, SQL tokens that must appear, result column, low, high), in priority order.
GOLD_RULES = (
    ("reorder_rate", ("reorder", "reorder_rate", "reordered"), ("REORDERED", "COUNT"),
     "reorder_rate_pct", 40, 70),
    ("avg_basket_size", ("basket size", "basket_size", "items per order"), ("AVG", "COUNT"),
     "avg_basket_size", 1, 15),
    ("top_products", ("top product", "most ordered product", "popular product", "healthiest",
                      "nutrition grade"), ("COUNT", "PRODUCT_NAME", "ORDER BY"),
     "times_ordered", 100, 5_000_000),
    ("retention_rate", ("retention", "retained", "repeat customer"), ("COUNT", "USER_ID"),
     "retention_rate_pct", 80, 95),
)


def gold_columns(question: Column, sql: Column, columns: Column, first_row: Column,
                 rows_returned: Column) -> tuple[Column, Column]:
    """(matched_kpi, issues) for one run; the first rule whose keyword is in the question applies."""
    q = F.lower(F.coalesce(question, F.lit("")))
    s = F.upper(F.coalesce(sql, F.lit("")))
    cols = F.transform(F.coalesce(columns, F.array().cast("array<string>")), lambda c: F.lower(c))
    row = F.coalesce(first_row, F.array().cast("array<string>"))
    matched = F.lit(None).cast("string")
    issues = F.array().cast("array<string>")
    for kpi, keywords, tokens, col, lo, hi in reversed(GOLD_RULES):
        hit = F.lit(False)
        for kw in keywords:
            hit = hit | q.contains(kw)
        missing = [F.when(~s.contains(t), F.array(F.lit(f"missing:{t}"))).otherwise(F.array().cast("array<string>"))
                   for t in tokens]
        pos = F.array_position(cols, F.lit(col))
        raw = as_number(F.try_element_at(row, F.when(pos > 0, pos).cast("int")))
        v = F.when(raw < 2, raw * 100).otherwise(raw)
        value_check = F.when(
            (F.coalesce(rows_returned, F.lit(0)) > 0) & (pos > 0),
            F.when(raw.isNull(), F.array(F.lit("bad_value")))
            .when((v < lo) | (v > hi), F.array(F.lit("range")))
            .otherwise(F.array().cast("array<string>")),
        ).otherwise(F.array().cast("array<string>"))
        matched = F.when(hit, F.lit(kpi)).otherwise(matched)
        issues = F.when(hit, F.concat(*missing, value_check)).otherwise(issues)
    return matched, issues


def check_gold_kpis(runs: DataFrame) -> DataFrame:
    matched, issues = gold_columns(
        F.col("question"), F.col("sql"), F.col("columns"), F.col("first_row"), F.col("rows_returned"),
    )
    return with_sql(runs).select("run_id", matched.alias("matched_kpi"), issues.alias("issues")).select(
        "run_id", "matched_kpi", (F.size("issues") == 0).alias("passed"), "issues"
    )


# -- all layers ------------------------------------------------------------------

def layer_verdicts(runs: DataFrame) -> DataFrame:
    """Per run, every layer's outcome side by side (one pass over the log)."""
    checked = with_review(with_policy(with_sql(runs)))
    _, gold = gold_columns(F.col("question"), F.col("sql"), F.col("columns"), F.col("first_row"),
                           F.col("rows_returned"))
    return checked.select(
        "run_id",
        F.col("policy_rule").isNull().alias("policy_passed"),
        F.col("error"),
        literal_issues(F.col("sql")).alias("literal_issue_list"),
        "review_passed",
        F.col("review_issues").alias("review_issue_list"),
        plausibility_issues(F.col("columns"), F.col("first_row")).alias("plausibility_issue_list"),
        gold.alias("gold_issue_list"),
    )


def summarize_layers(layers: DataFrame) -> DataFrame:
    """(run_id, policy_passed, literal_issues, review_passed, plausibility_issues, gold_passed,
    all_passed, needs_correction) from ``layer_verdicts``."""
    lit_n = F.size("literal_issue_list")
    plaus_n = F.size("plausibility_issue_list")
    gold_ok = F.size("gold_issue_list") == 0
    all_passed = (
        F.col("policy_passed") & F.col("error").isNull() & (lit_n == 0) & F.col("review_passed")
        & (plaus_n == 0) & gold_ok
    )
    needs = F.col("policy_passed") & ((lit_n > 0) | (F.size("review_issue_list") > 0) | (plaus_n > 0))
    return layers.select(
        "run_id", "policy_passed", lit_n.alias("literal_issues"), "review_passed",
        plaus_n.alias("plausibility_issues"), gold_ok.alias("gold_passed"),
        all_passed.alias("all_passed"), needs.alias("needs_correction"),
    )


def summarize_checks(runs: DataFrame) -> DataFrame:
    return summarize_layers(layer_verdicts(runs)).select("run_id", "all_passed", "needs_correction")


def verdicts_long(layers: DataFrame) -> DataFrame:
    """(run_id, layer, passed, issues): one row per run and checking layer.

    Layer 0 is the policy; the policy's rule is its only issue.
    """
    empty = F.array().cast("array<string>")
    def entry(layer: int, passed: Column, issues: Column) -> Column:
        return F.struct(
            F.lit(layer).alias("layer"), passed.cast("boolean").alias("passed"),
            issues.cast("array<string>").alias("issues"),
        )

    entries = F.array(
        entry(0, F.col("policy_passed"), empty),
        entry(1, F.size("literal_issue_list") == 0, F.col("literal_issue_list")),
        entry(2, F.col("review_passed"), F.col("review_issue_list")),
        entry(3, F.size("plausibility_issue_list") == 0, F.col("plausibility_issue_list")),
        entry(5, F.size("gold_issue_list") == 0, F.col("gold_issue_list")),
    )
    return layers.select("run_id", F.inline(entries)).toDF("run_id", "layer", "passed", "issues")
