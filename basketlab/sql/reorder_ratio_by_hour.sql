SELECT order_hour_of_day AS hour,
       CAST(count(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_lines,
       CAST(count(*) FILTER (WHERE reordered = 0) AS BIGINT) AS first_time_lines,
       CASE WHEN count(*) FILTER (WHERE reordered = 0) > 0
            THEN count(*) FILTER (WHERE reordered = 1) / count(*) FILTER (WHERE reordered = 0) END AS reorder_ratio
FROM w_lines GROUP BY 1 ORDER BY 1
