SELECT CAST(count(*) AS BIGINT) AS order_count FROM w_orders
WHERE order_dow IN (0, 6) AND order_hour_of_day BETWEEN 8 AND 11
