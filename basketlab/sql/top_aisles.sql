SELECT a.aisle, CAST(count(*) AS BIGINT) AS items_ordered
FROM w_lines l JOIN w_aisles a USING (aisle_id)
GROUP BY a.aisle ORDER BY items_ordered DESC, a.aisle LIMIT 10
