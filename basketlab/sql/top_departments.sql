SELECT d.department, CAST(count(*) AS BIGINT) AS items_ordered
FROM w_lines l JOIN w_departments d USING (department_id)
GROUP BY d.department ORDER BY items_ordered DESC, d.department LIMIT 10
