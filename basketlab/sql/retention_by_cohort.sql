WITH u AS (SELECT user_id, max(order_number) AS m FROM w_orders GROUP BY user_id),
t AS (SELECT CAST(ntile(10) OVER (ORDER BY user_id) AS INTEGER) AS cohort, m FROM u)
SELECT cohort, CAST(count(*) AS BIGINT) AS total_users,
       CAST(count(*) FILTER (WHERE m >= 5) AS BIGINT) AS retained_after_5,
       ((20000 * count(*) FILTER (WHERE m >= 5) + count(*)) // (2 * count(*))) / 100.0 AS retention_rate_pct
FROM t GROUP BY cohort ORDER BY cohort
