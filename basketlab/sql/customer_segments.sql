WITH u AS (SELECT user_id, count(*) AS n FROM w_orders GROUP BY user_id),
s AS (SELECT CASE WHEN n <= 3 THEN 'Low (1-3 orders)' WHEN n <= 10 THEN 'Medium (4-10 orders)'
                  ELSE 'High (10+ orders)' END AS segment, n FROM u)
SELECT segment, CAST(count(*) AS BIGINT) AS user_count,
       ((200 * sum(n) + count(*)) // (2 * count(*))) / 100.0 AS avg_orders
FROM s GROUP BY segment ORDER BY avg_orders
