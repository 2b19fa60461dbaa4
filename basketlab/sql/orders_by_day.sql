SELECT o.order_dow, d.name AS day_name, CAST(count(*) AS BIGINT) AS order_count
FROM w_orders o JOIN w_day_names d ON d.dow = o.order_dow
GROUP BY o.order_dow, d.name ORDER BY o.order_dow
