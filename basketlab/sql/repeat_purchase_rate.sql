SELECT ((20000 * count(DISTINCT CASE WHEN order_number >= 2 THEN user_id END) + count(DISTINCT user_id))
        // (2 * count(DISTINCT user_id))) / 100.0 AS repeat_purchase_rate_pct
FROM w_orders
