SELECT ((200 * count(*) + count(DISTINCT order_id)) // (2 * count(DISTINCT order_id))) / 100.0 AS avg_basket_size
FROM w_prior
