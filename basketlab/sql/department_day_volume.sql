WITH top AS (SELECT d.department FROM w_lines l JOIN w_departments d USING (department_id)
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5)
SELECT d.department, l.order_dow, CAST(count(DISTINCT l.order_id) AS BIGINT) AS order_count
FROM w_lines l JOIN w_departments d USING (department_id)
WHERE d.department IN (SELECT department FROM top)
GROUP BY 1, 2 ORDER BY 1, 2
