-- Per month, distinct orders with no item on (order_id, order_date), and the totals they carry.
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS orders_without_items,
       CAST(count_if(o.total_amount = 0) AS BIGINT) AS zero_total,
       CAST(count_if(o.total_amount IS NULL) AS BIGINT) AS null_total,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(18,2)) AS stored_amount
FROM (SELECT DISTINCT * FROM order_headers) o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id AND i.order_date = o.order_date)
GROUP BY 1 ORDER BY 1
