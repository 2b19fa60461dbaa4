SELECT (SELECT CAST(max(n) AS BIGINT) FROM (SELECT count(*) AS n FROM w_prior GROUP BY order_id)) AS max_basket_size,
       avg(add_to_cart_order) AS avg_add_to_cart, sum(reordered) / count(*) AS reorder_fraction
FROM w_prior
