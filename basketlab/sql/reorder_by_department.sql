SELECT d.department, CAST(count(*) AS BIGINT) AS total_items, CAST(sum(reordered) AS BIGINT) AS reordered_items,
       ((20000 * sum(reordered) + count(*)) // (2 * count(*))) / 100.0 AS reorder_rate_pct
FROM w_lines l JOIN w_departments d USING (department_id)
GROUP BY d.department ORDER BY reorder_rate_pct DESC, d.department
