SELECT CASE WHEN order_dow IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(count(*) AS BIGINT) AS order_volume
FROM w_orders GROUP BY 1 ORDER BY 1
