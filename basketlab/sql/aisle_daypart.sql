SELECT a.aisle,
       CAST(count(*) FILTER (WHERE order_hour_of_day BETWEEN 6 AND 11) AS BIGINT) AS morning_orders,
       CAST(count(*) FILTER (WHERE order_hour_of_day BETWEEN 17 AND 21) AS BIGINT) AS evening_orders
FROM w_lines l JOIN w_aisles a USING (aisle_id)
GROUP BY a.aisle HAVING count(*) FILTER (WHERE order_hour_of_day BETWEEN 6 AND 11) > 10000
ORDER BY morning_orders DESC, a.aisle LIMIT 15
