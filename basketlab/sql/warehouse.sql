-- The clean warehouse over the raw tables, as DuckDB common table expressions.
w_departments AS (SELECT DISTINCT department_id, department FROM departments),
w_aisles AS (SELECT DISTINCT aisle_id, aisle FROM aisles),
w_products AS (
  SELECT DISTINCT product_id, product_name, aisle_id, department_id FROM products
  WHERE length(product_name) <= 200
    AND aisle_id IN (SELECT aisle_id FROM aisles)
    AND department_id IN (SELECT department_id FROM departments)),
w_orders AS (
  SELECT DISTINCT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
         days_since_prior_order
  FROM shop_orders WHERE order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23),
w_prior AS (
  SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM order_products_prior
  WHERE reordered IN (0, 1) AND order_id IN (SELECT order_id FROM w_orders)
    AND product_id IN (SELECT product_id FROM w_products)),
w_train AS (
  SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM order_products_train
  WHERE reordered IN (0, 1) AND order_id IN (SELECT order_id FROM w_orders)
    AND product_id IN (SELECT product_id FROM w_products)),
w_lines AS (
  SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.eval_set,
         o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order,
         p.product_name, p.aisle_id, p.department_id
  FROM w_prior l JOIN w_orders o USING (order_id) JOIN w_products p USING (product_id)),
w_food AS (
  SELECT code, product_name, categories_en, main_category_en, energy_100g, fat_100g,
         saturated_fat_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g,
         salt_100g, sodium_100g, nutrition_grade_fr, ingredients_text, labels_en, countries_en
  FROM food_facts WHERE product_name IS NOT NULL AND contains(countries_en, 'United States')),
w_holidays AS (
  SELECT CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) AS date, "Holiday" AS holiday,
         "WeekDay" AS weekday, "Month" AS month, "Day" AS day, "Year" AS year
  FROM holiday_dates WHERE try_strptime("Date", '%Y-%m-%d') IS NOT NULL),
w_day_names AS (
  SELECT * FROM (VALUES (0, 'Sunday'), (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'),
                        (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday')) AS t(dow, name))
