SELECT nutrition_grade_fr, CAST(count(*) AS BIGINT) AS product_count
FROM w_food WHERE nutrition_grade_fr IS NOT NULL GROUP BY 1 ORDER BY 1
