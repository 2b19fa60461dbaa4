SELECT product_name, nutrition_grade_fr, round(proteins_100g, 1) AS protein, round(energy_100g, 1) AS energy,
       times_ordered
FROM (SELECT l.product_name, f.nutrition_grade_fr, f.proteins_100g, f.energy_100g,
             CAST(count(*) AS BIGINT) AS times_ordered
      FROM w_lines l JOIN w_food f ON lower(l.product_name) = lower(f.product_name)
      WHERE f.nutrition_grade_fr IN ('a', 'b')
      GROUP BY 1, 2, 3, 4
      ORDER BY times_ordered DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST LIMIT 15)
ORDER BY times_ordered DESC, product_name NULLS FIRST, nutrition_grade_fr NULLS FIRST, proteins_100g NULLS FIRST, energy_100g NULLS FIRST
