WITH u AS (SELECT user_id, max(order_number) AS m FROM w_orders GROUP BY user_id),
n AS (SELECT DISTINCT order_number FROM w_orders),
c AS (SELECT order_number, (SELECT count(*) FROM u WHERE m >= order_number) AS reached,
             (SELECT count(*) FROM u WHERE m = order_number) AS stopped, (SELECT count(*) FROM u) AS everyone FROM n)
SELECT order_number, reached AS users_reached, stopped AS users_stopped,
       ((20000 * stopped + reached) // (2 * reached)) / 100.0 AS churn_pct,
       ((20000 * reached + everyone) // (2 * everyone)) / 100.0 AS retained_pct
FROM c
