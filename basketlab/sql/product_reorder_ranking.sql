SELECT product_name, CAST(count(*) AS BIGINT) AS lines,
       ((20000 * sum(reordered) + count(*)) // (2 * count(*))) / 100.0 AS reorder_rate_pct
FROM w_lines GROUP BY 1 HAVING count(*) > 10000
ORDER BY reorder_rate_pct DESC, product_name LIMIT 5
