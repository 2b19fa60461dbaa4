WITH b AS (SELECT order_id, count(*) AS n, sum(reordered) AS r, count(DISTINCT aisle_id) AS a FROM w_lines GROUP BY order_id),
bb AS (SELECT ((200 * sum(n) + count(*)) // (2 * count(*))) / 100.0 AS avg_basket_size,
              ((20000 * sum(r) + sum(n)) // (2 * sum(n))) / 100.0 AS reorder_rate_pct,
              ((200 * sum(a) + count(*)) // (2 * count(*))) / 100.0 AS avg_basket_diversity_aisles FROM b),
o AS (SELECT CAST(count(*) AS BIGINT) AS total_orders,
             ((200 * CAST(sum(days_since_prior_order) AS BIGINT) + count(days_since_prior_order))
               // (2 * count(days_since_prior_order))) / 100.0 AS avg_days_between_orders,
             CAST(count(DISTINCT user_id) AS BIGINT) AS total_unique_users FROM w_orders)
SELECT o.total_orders, bb.avg_basket_size, bb.reorder_rate_pct, o.avg_days_between_orders,
       o.total_unique_users, (SELECT CAST(count(*) AS BIGINT) FROM w_products) AS total_products,
       bb.avg_basket_diversity_aisles
FROM o, bb
