"""Rules of the history audit and the allergen search, on small made-up rows."""

from basketlab.operators import histories


def test_each_contradiction_is_listed_once(spark):
    orders = spark.createDataFrame(
        [(1, 1, 1, None), (2, 1, 2, 5.0), (3, 1, 2, 5.0), (4, 1, 4, None), (4, 1, 4, None), (5, 2, 1, 3.0)],
        "order_id LONG, user_id LONG, order_number INT, days_since_prior_order DOUBLE")
    line = "order_id LONG, product_id LONG, reordered INT"
    prior = spark.createDataFrame([(1, 7, 0), (2, 7, 1), (3, 7, 0), (3, 7, 0), (5, 7, 1), (99, 7, 1)], line)
    train = spark.createDataFrame([(4, 7, 1), (4, 8, None), (2, 9, 2)], line)
    found = histories.audit_order_history(orders, prior, train).collect()
    assert sorted((r.rule, r.user_id, r.order_id, r.product_id or 0) for r in found) == [
        ("missing_gap", 1, 4, 0), ("missing_previous", 1, 4, 0), ("repeated_number", 1, 2, 0), ("repeated_number", 1, 3, 0),
        ("unexpected_gap", 2, 5, 0), ("wrong_reordered", 1, 2, 9), ("wrong_reordered", 1, 3, 7), ("wrong_reordered", 1, 4, 8),
        ("wrong_reordered", 2, 5, 7)]


def test_allergens_are_whole_words(spark):
    texts = ["SOY lecithin, milkweed", "milk,milk;Peanuts", "shellfish", "nuts2, émilk", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select(histories.named_words("t", histories.ALLERGENS).alias("w"))
    assert [r.w for r in rows.collect()] == [["soy"], ["milk", "peanuts"], ["shellfish"], [], [], None]
