SELECT l.product_name, a.aisle, d.department, CAST(count(*) AS BIGINT) AS times_ordered,
       ((2000 * sum(reordered) + count(*)) // (2 * count(*))) / 10.0 AS reorder_pct
FROM w_lines l JOIN w_aisles a USING (aisle_id) JOIN w_departments d USING (department_id)
GROUP BY 1, 2, 3 ORDER BY times_ordered DESC, 1, 2, 3 LIMIT 20
