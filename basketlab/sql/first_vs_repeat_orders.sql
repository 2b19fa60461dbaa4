WITH b AS (SELECT order_id, count(*) AS n FROM w_prior GROUP BY order_id)
SELECT CASE WHEN order_number = 1 THEN 'first' ELSE 'repeat' END AS order_type,
       CAST(count(*) AS BIGINT) AS order_count,
       CASE WHEN count(b.n) > 0 THEN ((200 * sum(b.n) + count(b.n)) // (2 * count(b.n))) / 100.0 END AS avg_basket_size
FROM w_orders o LEFT JOIN b USING (order_id) GROUP BY 1 ORDER BY 1
