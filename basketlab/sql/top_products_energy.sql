WITH t AS (SELECT product_name, CAST(count(DISTINCT order_id) AS BIGINT) AS times_ordered
           FROM w_lines GROUP BY 1 ORDER BY times_ordered DESC, product_name LIMIT 20),
e AS (SELECT lower(product_name) AS lname, avg(energy_100g) AS avg_energy FROM w_food GROUP BY 1)
SELECT t.product_name, t.times_ordered, e.avg_energy
FROM t LEFT JOIN e ON lower(t.product_name) = e.lname ORDER BY times_ordered DESC, product_name
