SELECT product_name, CAST(count(DISTINCT order_id) AS BIGINT) AS times_ordered
FROM w_lines GROUP BY product_name ORDER BY times_ordered DESC, product_name LIMIT 10
