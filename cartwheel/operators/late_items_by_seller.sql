-- Per seller and ISO week of the order: distinct items, items recorded over a day late, longest delay in seconds.
WITH i AS (SELECT DISTINCT * FROM order_items WHERE created_at IS NOT NULL AND order_date IS NOT NULL)
SELECT p.seller_id, CAST(date_trunc('week', i.order_date) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS items,
       CAST(count_if(date_diff('second', i.order_date, i.created_at) > 86400) AS BIGINT) AS late_items,
       CAST(max(date_diff('second', i.order_date, i.created_at)) AS BIGINT) AS max_delay_seconds
FROM i JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2 ORDER BY 1, 2
