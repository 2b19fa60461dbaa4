SELECT ((200 * CAST(sum(days_since_prior_order) AS BIGINT) + count(days_since_prior_order))
        // (2 * count(days_since_prior_order))) / 100.0 AS avg_days_between_orders
FROM w_orders
