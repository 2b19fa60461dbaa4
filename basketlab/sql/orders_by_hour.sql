SELECT order_hour_of_day AS hour, CAST(count(*) AS BIGINT) AS order_count
FROM w_orders GROUP BY 1 ORDER BY 1
