WITH x AS (SELECT order_id, department_id, count(*) AS n FROM w_lines GROUP BY 1, 2)
SELECT d.department, ((200 * sum(n) + count(*)) // (2 * count(*))) / 100.0 AS avg_basket_size
FROM x JOIN w_departments d USING (department_id)
GROUP BY d.department ORDER BY avg_basket_size DESC, d.department
