SELECT user_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       avg(days_since_prior_order) AS avg_days_between_orders, max(order_number) AS max_order_number
FROM w_orders WHERE eval_set = 'prior' GROUP BY user_id
