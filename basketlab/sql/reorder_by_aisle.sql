SELECT a.aisle, ((20000 * sum(reordered) + count(*)) // (2 * count(*))) / 100.0 AS reorder_rate_pct
FROM w_lines l JOIN w_aisles a USING (aisle_id)
GROUP BY a.aisle ORDER BY reorder_rate_pct DESC, a.aisle LIMIT 1
