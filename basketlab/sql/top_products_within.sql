SELECT l.product_name, CAST(count(DISTINCT order_id) AS BIGINT) AS times_ordered
FROM w_lines l JOIN w_departments d USING (department_id)
WHERE lower(d.department) = 'bakery'
GROUP BY 1 ORDER BY times_ordered DESC, product_name LIMIT 10
