WITH p AS (
  SELECT h.holiday, h.date, CAST(count(*) AS BIGINT) AS holiday_orders
  FROM w_orders o JOIN w_holidays h ON dayofyear(h.date) = o.order_id % 365
  GROUP BY h.holiday, h.date)
SELECT holiday, date, holiday_orders,
       ((200 * sum(holiday_orders) OVER () + count(*) OVER ()) // (2 * count(*) OVER ())) / 100.0 AS avg_daily_orders
FROM p ORDER BY holiday_orders DESC, holiday, date
