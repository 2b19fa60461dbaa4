SELECT o.order_dow, d.name AS day_name, o.order_hour_of_day AS hour, CAST(count(*) AS BIGINT) AS order_count
FROM w_orders o JOIN w_day_names d ON d.dow = o.order_dow
GROUP BY 1, 2, 3 ORDER BY 1, 3
