SELECT d.department, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       ((2000 * sum(reordered) + count(*)) // (2 * count(*))) / 10.0 AS reorder_pct
FROM w_lines l JOIN w_departments d USING (department_id)
GROUP BY d.department ORDER BY order_count DESC, d.department
