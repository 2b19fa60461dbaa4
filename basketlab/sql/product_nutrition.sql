WITH g AS (SELECT lower(product_name) AS lname, nutrition_grade_fr, avg(energy_100g) AS energy_100g,
                  avg(proteins_100g) AS proteins_100g, avg(sugars_100g) AS sugars_100g
           FROM w_food GROUP BY 1, 2)
SELECT p.product_id, p.product_name, g.nutrition_grade_fr, g.energy_100g, g.proteins_100g, g.sugars_100g
FROM w_products p JOIN g ON lower(p.product_name) = g.lname
