SELECT product_id, CAST(count(*) AS BIGINT) AS times_ordered
FROM (SELECT product_id FROM w_prior UNION ALL SELECT product_id FROM w_train) GROUP BY product_id
