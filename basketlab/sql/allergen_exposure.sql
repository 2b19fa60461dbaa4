WITH a AS (SELECT unnest(['milk', 'eggs', 'fish', 'shellfish', 'nuts', 'peanuts', 'wheat', 'soy', 'sesame']) AS allergen),
c AS (SELECT DISTINCT product_id, allergen FROM w_products p JOIN w_food f ON lower(p.product_name) = lower(f.product_name), a
      WHERE regexp_matches(lower(ingredients_text), '(^|[^\p{L}\p{Nd}])' || allergen || '($|[^\p{L}\p{Nd}])'))
SELECT user_id, allergen, count(DISTINCT product_id) AS products, count(DISTINCT order_id) AS orders,
       max(order_number) AS last_order_number
FROM w_lines JOIN c USING (product_id) GROUP BY user_id, allergen
