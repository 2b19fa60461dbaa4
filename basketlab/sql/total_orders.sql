SELECT CAST(count(*) AS BIGINT) AS total_orders FROM w_orders
