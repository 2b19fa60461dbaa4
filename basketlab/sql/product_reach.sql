SELECT product_name, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users
FROM w_lines GROUP BY 1 ORDER BY unique_users DESC, product_name LIMIT 20
