WITH v AS (
  SELECT 'order_id' AS key_column, order_id AS number, NULL AS name, order_id, user_id FROM w_lines
  UNION ALL SELECT 'user_id', user_id, NULL, order_id, user_id FROM w_lines
  UNION ALL SELECT 'product_id', product_id, NULL, order_id, user_id FROM w_lines
  UNION ALL SELECT 'product_name', NULL, product_name, order_id, user_id FROM w_lines
  UNION ALL SELECT 'aisle_id', aisle_id, NULL, order_id, user_id FROM w_lines
  UNION ALL SELECT 'department_id', department_id, NULL, order_id, user_id FROM w_lines),
g AS (SELECT key_column, number, name, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users
      FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY key_column ORDER BY lines DESC, number, name) AS rank,
             count(*) OVER (PARTITION BY key_column) AS distinct_keys FROM g),
t AS (SELECT count(*) AS l, count(DISTINCT order_id) AS o, count(DISTINCT user_id) AS u FROM w_lines)
SELECT key_column, CAST(rank AS INTEGER) AS rank, coalesce(name, CAST(number AS VARCHAR)) AS key_value, lines, orders, users,
       lines / l AS line_share, orders / o AS order_share, users / u AS user_share, distinct_keys
FROM r, t WHERE rank <= 10
