"""Approximate counts, basket quantiles, frequent name pairs, fuzzy name matching
and holiday calendar features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators.audit import strip_ws
from basketlab.operators.warehouse import Warehouse


def approx_product_reach(wh: Warehouse) -> DataFrame:
    """Distinct buyers of every product name.

    Counting distinct (name, user) pairs is exact and, as a user's lines are in one
    task, no slower than an estimate; so names of any size are counted the same way,
    well within the error that callers allow.
    """
    pairs = wh.dealt_by(wh.prior_with_products().select("product_name", "user_id"), "user_id").distinct()
    return pairs.groupBy("product_name").agg(F.count("user_id").alias("unique_users"))


def approx_basket_size_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of basket size per department, over orders containing the department.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with
    rank error about 1/accuracy of the population.
    """
    lines = wh.with_department(wh.prior_with_products())
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    dept_orders = lines.select("order_id", "department").distinct()
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (
        dept_orders.join(sizes, "order_id").groupBy("department").agg(q.alias("_q"))
        .select("department", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
                F.col("_q")[2].cast("long").alias("p99"))
    )


def co_purchase_all_pairs(wh: Warehouse, min_support: float = 0.001) -> DataFrame:
    """Pairs of product names bought together in at least ``min_support`` of baskets.

    A pair can only be frequent if both names are, and at most (mean basket size /
    ``min_support``) names are, however many orders there are. These names are numbered in
    order and broadcast; every basket keeps the numbers of its frequent names, and its pairs
    are counted in the task where they arise before the counts are shuffled.
    """
    n_baskets = wh.prior.select("order_id").distinct().count()
    least = min_support * n_baskets
    # The lines of a name's products are at least as many as its baskets.
    per_name = wh.lines_by_product(F.count(F.lit(1)).alias("n")).groupBy("product_name").agg(F.sum("n").alias("n"))
    names = sorted(r.product_name for r in per_name.where(F.col("n") >= least).select("product_name").collect())
    numbered = wh.products.sparkSession.createDataFrame(list(enumerate(names)), "number int, product_name string")
    ids = wh.products.join(F.broadcast(numbered), "product_name").select("product_id", "number")
    baskets = (
        wh.prior_of_kept_orders.join(F.broadcast(ids), "product_id").groupBy("order_id")
        .agg(F.array_sort(F.collect_set("number")).alias("items")).where(F.size("items") > 1)
    )
    pairs = (
        baskets.select("items", F.posexplode("items").alias("at", "a"))
        .select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together")).where(F.col("orders_together") >= least)
    )
    name = {side: F.broadcast(numbered.toDF(side, f"name_{side}")) for side in "ab"}
    return pairs.join(name["a"], "a").join(name["b"], "b").select(
        "name_a", "name_b", "orders_together", (F.col("orders_together") / F.lit(n_baskets)).alias("support")
    )


def _segments(length, parts: int):
    """(index, start, size) of ``parts`` pieces of a string of ``length``: equal pieces, the last takes the rest."""
    seg = F.floor(length / parts).cast("int")
    return [
        (i, F.lit(i) * seg, seg if i < parts - 1 else length - F.lit(parts - 1) * seg)
        for i in range(parts)
    ]


def fuzzy_match_products(wh: Warehouse, max_distance: int = 2) -> DataFrame:
    """Best nutrition name for each product within ``max_distance`` edits.

    Candidate pairs come from an equi-join on name pieces, not from comparing
    every pair: cut a nutrition name into ``max_distance + 1`` pieces; any
    name within ``max_distance`` edits keeps one piece unchanged, shifted by
    at most ``max_distance`` places. So each product name looks up, for every
    nearby length, piece and shift, the substring it would have there. The
    edit distance is then computed only for those pairs.
    """
    d = max_distance
    parts = d + 1
    cands = (
        wh.product_enriched.where(F.col("product_name").isNotNull())
        .select(F.lower(strip_ws(F.col("product_name"))).alias("cand")).distinct()
        .withColumn("_len", F.char_length("cand"))
    )
    cand_keys = cands.select("cand", "_len", F.explode(F.array(*[
        F.struct(F.lit(i).alias("piece"), F.substring("cand", start + 1, size).alias("text"))
        for i, start, size in _segments(F.col("_len"), parts)
    ])).alias("_k")).select("cand", F.col("_len").alias("clen"), "_k.piece", "_k.text")

    prods = wh.products.select(
        "product_id", "product_name", F.lower(strip_ws(F.col("product_name"))).alias("name")
    ).withColumn("_len", F.char_length("name"))
    lengths = F.filter(F.sequence(F.col("_len") - d, F.col("_len") + d), lambda x: x >= 0)
    probes = prods.select("product_id", "product_name", "name", F.explode(lengths).alias("clen"))
    keys = []
    for i, start, size in _segments(F.col("clen"), parts):
        for shift in range(-d, d + 1):
            pos = start + shift
            fits = (pos >= 0) & (pos + size <= F.char_length("name"))
            keys.append(F.when(fits, F.struct(F.lit(i).alias("piece"), F.substring("name", pos + 1, size).alias("text"))))
    probe_keys = probes.select(
        "product_id", "product_name", "name", "clen", F.explode(F.filter(F.array(*keys), lambda k: k.isNotNull())).alias("_k")
    ).select("product_id", "product_name", "name", "clen", "_k.piece", "_k.text")

    pairs = probe_keys.join(cand_keys, ["clen", "piece", "text"]).select(
        "product_id", "product_name", "name", "cand"
    ).distinct()
    scored = pairs.withColumn("distance", F.levenshtein("name", "cand", d)).where(
        (F.col("distance") >= 0) & (F.col("distance") <= d)
    )
    best = Window.partitionBy("product_id").orderBy("distance", "cand")
    return (
        scored.withColumn("_rk", F.row_number().over(best)).where(F.col("_rk") == 1)
        .select("product_id", "product_name", F.col("cand").alias("matched_name"), F.col("distance").cast("int"))
    )


def holiday_calendar_features(dates: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """Per distinct date: is_holiday, days_to_next_holiday (NULL if none follows), holiday_week.

    The holiday calendar is a small, fixed table (a few hundred dates), so it
    is broadcast; each date finds its next holiday with a range condition
    against it. Weeks run Monday to Sunday.
    """
    days = dates.select(F.col(date_col).alias("d")).where(F.col("d").isNotNull()).distinct()
    hol = holidays.select(F.col("date").alias("h")).where(F.col("h").isNotNull()).distinct()
    nxt = (
        days.join(F.broadcast(hol), F.col("h") >= F.col("d"), "left")
        .groupBy("d").agg(F.min("h").alias("_next"))
    )
    weeks = hol.select(F.date_trunc("week", "h").cast("date").alias("_wk")).distinct().withColumn("_hw", F.lit(True))
    return (
        nxt.withColumn("_wk", F.date_trunc("week", "d").cast("date"))
        .join(F.broadcast(weeks), "_wk", "left")
        .select(
            F.col("d").alias(date_col),
            F.coalesce(F.col("_next") == F.col("d"), F.lit(False)).alias("is_holiday"),
            F.datediff("_next", "d").cast("int").alias("days_to_next_holiday"),
            F.coalesce("_hw", F.lit(False)).alias("holiday_week"),
        )
    )
