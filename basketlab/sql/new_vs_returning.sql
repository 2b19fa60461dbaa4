SELECT d.name AS day, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE order_number = 1) AS BIGINT) AS new_customer_orders,
       ((20000 * count(*) FILTER (WHERE order_number = 1) + count(*)) // (2 * count(*))) / 100.0 AS new_pct
FROM w_orders o JOIN w_day_names d ON d.dow = o.order_dow
GROUP BY o.order_dow, d.name ORDER BY o.order_dow
