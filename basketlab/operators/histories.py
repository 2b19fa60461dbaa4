"""Users' order histories: contradictions, churn, allergens in what they bought, and hot keys."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.numeric import half_up_ratio
from basketlab.operators.warehouse import Warehouse, line_tasks

ALLERGENS = ("milk", "eggs", "fish", "shellfish", "nuts", "peanuts", "wheat", "soy", "sesame")


def sequence_errors(orders: DataFrame) -> DataFrame:
    """(rule, user_id, order_id, product_id): orders that don't fit into their user's sequence.

    Each order leaves its number, and the number it allows to follow, in one table per user
    and number, so no user's whole history has to sit in one task.
    """
    user, number = F.col("user_id"), F.col("order_number")
    marks = F.explode(F.array(
        F.struct(number.alias("order_number"), F.col("order_id").alias("holder"), F.lit(False).alias("follows")),
        F.struct((number + 1).alias("order_number"), F.lit(None).cast("long").alias("holder"), F.lit(True).alias("follows")),
    ))
    known = orders.select("user_id", marks.alias("m")).groupBy("user_id", "m.order_number").agg(
        (F.min("m.holder") != F.max("m.holder")).alias("shared"), F.max("m.follows").alias("follows"),
    )
    gap = F.col("days_since_prior_order")
    broken = F.array_compact(F.array(
        F.when(F.col("shared"), "repeated_number"),
        F.when((number != 1) & ~F.col("follows"), "missing_previous"),
        F.when((number == 1) & gap.isNotNull(), "unexpected_gap"),
        F.when((number > 1) & gap.isNull(), "missing_gap"),
    ))
    return orders.join(known, ["user_id", "order_number"]).select(
        F.explode(broken).alias("rule"), user, "order_id", F.lit(None).cast("long").alias("product_id")
    )


def reorder_flag_errors(orders: DataFrame, lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """(rule, user_id, order_id, product_id): lines whose reorder flag contradicts the user's earlier orders.

    A product counts as reordered if an order of the user with a lower number has it.
    ``tasks`` share the lines (None: as Spark decides).
    """
    history = Window.partitionBy("user_id", "product_id")
    of_users = lines.join(orders.select("order_id", "user_id", "order_number"), "order_id")
    flagged = (of_users.repartition(tasks, "user_id", "product_id") if tasks else of_users).withColumn(
        "bought_before", (F.col("order_number") > F.min("order_number").over(history)).cast("int")
    )
    return flagged.where(~F.col("reordered").eqNullSafe(F.col("bought_before"))).select(
        F.lit("wrong_reordered").alias("rule"), "user_id", "order_id", "product_id"
    ).distinct()


def audit_order_history(orders: DataFrame, *line_tables: DataFrame) -> DataFrame:
    """Every order and line that contradicts its user's own history, one row per broken rule.

    The raw tables are checked as given; repeated rows count once. Lines of unknown orders
    are left out. An order can break several rules.
    """
    orders = orders.select("order_id", "user_id", "order_number", "days_since_prior_order").distinct()
    lines = None
    for table in line_tables:
        part = table.select("order_id", "product_id", "reordered")
        lines = part if lines is None else lines.unionByName(part)
    tasks = line_tasks(lines)
    return sequence_errors(orders).unionByName(reorder_flag_errors(orders, lines.repartition(tasks, "order_id").distinct(), tasks))


def churn_by_order_number(wh: Warehouse) -> DataFrame:
    """Per order number: users who reach it, users who stop there, and both as percentages.

    The running total covers one row per order number, not per user.
    """
    last = wh.orders.groupBy("user_id").agg(F.max("order_number").alias("order_number"))
    stopped = last.groupBy("order_number").agg(F.count("*").alias("users_stopped"))
    numbers = wh.orders.where("order_number IS NOT NULL").select("order_number").distinct()
    from_here = Window.orderBy(F.desc("order_number"))
    reached = numbers.join(stopped, "order_number", "left").select(
        "order_number", F.coalesce("users_stopped", F.lit(0)).alias("users_stopped"),
    ).withColumn("users_reached", F.sum("users_stopped").over(from_here))
    everyone = F.max("users_reached").over(from_here.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return reached.withColumn("_all", everyone).select(
        "order_number", "users_reached", "users_stopped",
        half_up_ratio("users_stopped", "users_reached", factor=100).alias("churn_pct"),
        half_up_ratio("users_reached", "_all", factor=100).alias("retained_pct"),
    )


def named_words(text: str, words: tuple[str, ...]) -> Column:
    """The distinct given words (lower case, one word each) that a text column holds as whole words.

    One pass finds all of them. A letter or digit directly before or after makes it another word.
    """
    pattern = rf"(?<![\p{{L}}\p{{Nd}}])({'|'.join(map(re.escape, words))})(?![\p{{L}}\p{{Nd}}])"
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(pattern), 1))


def allergen_exposure(wh: Warehouse, allergens: tuple[str, ...] = ALLERGENS) -> DataFrame:
    """Per user and allergen: products that carry it, orders with such a product, and the last of these.

    A product carries what any nutrition row of the same name lists, ignoring letter case.
    """
    listed = wh.product_enriched.select(
        F.lower("product_name").alias("_name"), F.explode(named_words("ingredients_text", allergens)).alias("allergen")
    ).distinct()
    carried = wh.products.select("product_id", F.lower("product_name").alias("_name")).join(listed, "_name").select("product_id", "allergen").distinct()
    exposed = wh.prior_of_kept_orders.select("order_id", "product_id", "user_id", "order_number").join(carried, "product_id")
    # Each line counts as its product and as its order; all steps stay with the user's task.
    item = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")) for kind in ("product", "order")]))
    items = wh.dealt_by(exposed, "user_id").select("user_id", "allergen", "order_number", item.alias("item")).groupBy(
        "user_id", "allergen", "item.kind", "item.id",
    ).agg(F.max("order_number").alias("last"))
    return items.groupBy("user_id", "allergen").agg(
        F.count_if(F.col("kind") == "product").alias("products"), F.count_if(F.col("kind") == "order").alias("orders"),
        F.max("last").alias("last_order_number"),
    )


SKEW_KEYS = ("order_id", "user_id", "product_id", "product_name", "aisle_id", "department_id")


def basket_skew_report(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` values with most basket lines of each join key, with their share of lines, orders and users.

    An order belongs to one user, so distinct orders and users are counted by adding up
    in steps: lines per order, orders per user, users per value. A hot value is thus
    combined before every shuffle and never meets one task as single lines. Lines are
    dealt by user once, before each is taken for every key; both first steps stay there.
    """
    lines = wh.dealt_by(wh.prior_with_products().select("user_id", *[k for k in SKEW_KEYS if k != "user_id"]), "user_id")
    value = F.explode(F.array(*[F.struct(
        F.lit(key).alias("key_column"),
        F.lit(None).cast("long").alias("number") if key == "product_name" else F.col(key).cast("long").alias("number"),
        F.col(key).alias("name") if key == "product_name" else F.lit(None).cast("string").alias("name"),
    ) for key in SKEW_KEYS]))
    key = ["key_column", "number", "name"]
    per_order = lines.select(value.alias("v"), "user_id", "order_id").groupBy("v", "user_id", "order_id").agg(F.count("*").alias("lines"))
    per_user = per_order.groupBy("v", "user_id").agg(F.sum("lines").alias("lines"), F.count("*").alias("orders"))
    values = per_user.groupBy("v").agg(
        F.sum("lines").alias("lines"), F.sum("orders").alias("orders"), F.count("*").alias("users"),
    ).select("v.*", "lines", "orders", "users")
    sizes = values.groupBy("key_column").agg(F.count("*").alias("distinct_keys"), F.sum("lines").alias("all_lines"))
    size_of = lambda name: F.max(F.when(F.col("key_column") == name, F.col("distinct_keys"))).over(Window.partitionBy())
    sizes = sizes.select("*", size_of("order_id").alias("all_orders"), size_of("user_id").alias("all_users"))
    hottest = Window.partitionBy("key_column").orderBy(F.desc("lines"), *key[1:])
    top = values.withColumn("rank", F.row_number().over(hottest)).where(F.col("rank") <= k)
    return top.join(F.broadcast(sizes), "key_column").select(
        "key_column", "rank", F.coalesce("name", F.col("number").cast("string")).alias("key_value"), "lines", "orders", "users",
        (F.col("lines") / F.col("all_lines")).alias("line_share"), (F.col("orders") / F.col("all_orders")).alias("order_share"),
        (F.col("users") / F.col("all_users")).alias("user_share"), "distinct_keys",
    )
