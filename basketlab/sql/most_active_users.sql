WITH b AS (SELECT order_id, user_id, order_number, count(*) AS n FROM w_lines GROUP BY 1, 2, 3)
SELECT user_id, CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(n) AS BIGINT) AS total_items,
       ((200 * sum(n) + count(*)) // (2 * count(*))) / 100.0 AS avg_basket_size,
       max(order_number) AS max_order_sequence
FROM b GROUP BY user_id ORDER BY total_items DESC, user_id LIMIT 10
