WITH o AS (SELECT DISTINCT order_id, user_id, order_number, days_since_prior_order AS gap FROM shop_orders),
l AS (SELECT order_id, product_id, reordered FROM order_products_prior
      UNION SELECT order_id, product_id, reordered FROM order_products_train),
h AS (SELECT l.*, user_id, order_number FROM l JOIN o USING (order_id)),
f AS (SELECT user_id, product_id, min(order_number) AS first_number FROM h GROUP BY ALL)
SELECT 'repeated_number' AS rule, user_id, order_id, CAST(NULL AS BIGINT) AS product_id FROM o
WHERE EXISTS (SELECT 1 FROM o p WHERE p.user_id = o.user_id AND p.order_number = o.order_number AND p.order_id <> o.order_id)
UNION ALL SELECT 'missing_previous', user_id, order_id, NULL FROM o
WHERE order_number <> 1 AND NOT EXISTS (SELECT 1 FROM o p WHERE p.user_id = o.user_id AND p.order_number = o.order_number - 1)
UNION ALL SELECT 'unexpected_gap', user_id, order_id, NULL FROM o WHERE order_number = 1 AND gap IS NOT NULL
UNION ALL SELECT 'missing_gap', user_id, order_id, NULL FROM o WHERE order_number > 1 AND gap IS NULL
UNION ALL SELECT DISTINCT 'wrong_reordered', h.user_id, order_id, product_id FROM h JOIN f USING (user_id, product_id)
WHERE reordered IS DISTINCT FROM CAST(order_number > first_number AS INTEGER)
