SELECT product_name, CAST(sum(reordered) AS BIGINT) AS reorder_count
FROM w_lines GROUP BY 1 ORDER BY reorder_count DESC, product_name LIMIT 1
