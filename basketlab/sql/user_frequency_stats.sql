WITH u AS (SELECT user_id, count(*) AS n FROM w_orders GROUP BY user_id)
SELECT CAST(max(n) AS BIGINT) AS max_orders,
       100.0 * count(*) FILTER (WHERE n > 10) / count(*) AS pct_high_frequency,
       (SELECT avg(o.days_since_prior_order) FROM w_orders o JOIN u USING (user_id) WHERE u.n > 5)
         AS avg_days_between_orders
FROM u
