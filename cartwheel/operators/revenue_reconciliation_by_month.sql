-- Per month, stored-total revenue against item-subtotal revenue of revenue-status orders.
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE status IN ('PAID', 'SHIPPED', 'DELIVERED')),
     t AS (SELECT order_id, order_date, sum(subtotal) AS item_total FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1, 2),
     j AS (SELECT o.order_date, o.total_amount, t.item_total FROM o
           LEFT JOIN t ON t.order_id = o.order_id AND t.order_date = o.order_date)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS header_revenue,
       CAST(coalesce(sum(item_total), 0) AS DECIMAL(18,2)) AS item_revenue,
       CAST(sum(total_amount) - coalesce(sum(item_total), 0) AS DECIMAL(18,2)) AS difference,
       CAST(count_if(item_total IS NOT NULL AND total_amount <> item_total) AS BIGINT) AS mismatched_orders
FROM j GROUP BY 1 ORDER BY 1
