SELECT l.product_name, f.nutrition_grade_fr, f.energy_100g, f.proteins_100g, f.sugars_100g,
       CAST(count(*) AS BIGINT) AS times_ordered
FROM w_lines l JOIN w_food f ON lower(l.product_name) = lower(f.product_name)
WHERE f.nutrition_grade_fr IN ('a', 'b')
GROUP BY 1, 2, 3, 4, 5
ORDER BY times_ordered DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST
LIMIT 10
