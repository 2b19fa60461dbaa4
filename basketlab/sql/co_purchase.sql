WITH m AS (SELECT order_id, count(*) AS m FROM w_lines WHERE contains(lower(product_name), 'banana') GROUP BY order_id)
SELECT l.product_name, CAST(sum(m.m) AS BIGINT) AS co_purchase_count
FROM w_lines l JOIN m USING (order_id)
WHERE NOT contains(lower(l.product_name), 'banana')
GROUP BY l.product_name ORDER BY co_purchase_count DESC, l.product_name LIMIT 10
