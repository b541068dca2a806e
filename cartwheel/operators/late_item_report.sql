-- Per month: distinct items, items over a day late, items before their order, longest delay in seconds.
WITH i AS (SELECT order_date, date_diff('second', order_date, created_at) AS d
           FROM (SELECT DISTINCT * FROM order_items)
           WHERE created_at IS NOT NULL AND order_date IS NOT NULL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS items,
       CAST(count_if(d > 86400) AS BIGINT) AS late_items, CAST(count_if(d < 0) AS BIGINT) AS early_items,
       CAST(max(d) AS BIGINT) AS max_delay_seconds
FROM i GROUP BY 1 ORDER BY 1
