WITH b AS (SELECT order_id, count(DISTINCT aisle_id) AS n FROM w_lines GROUP BY order_id)
SELECT ((200 * sum(n) + count(*)) // (2 * count(*))) / 100.0 AS avg_aisles_per_order FROM b
