SELECT l.order_id, l.user_id, l.eval_set, l.order_number, l.order_dow, l.order_hour_of_day,
       l.days_since_prior_order, l.product_id, l.add_to_cart_order, l.reordered, l.product_name,
       a.aisle, d.department
FROM w_lines l JOIN w_aisles a USING (aisle_id) JOIN w_departments d USING (department_id)
