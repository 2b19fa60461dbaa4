WITH b AS (SELECT order_id, order_hour_of_day, count(*) AS n FROM w_lines GROUP BY 1, 2)
SELECT order_hour_of_day AS hour, ((200 * sum(n) + count(*)) // (2 * count(*))) / 100.0 AS avg_basket_size
FROM b GROUP BY 1 ORDER BY avg_basket_size DESC, hour
