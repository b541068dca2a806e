-- Orders, units and item revenue per seller, month and stored status, all time.
WITH o AS (SELECT DISTINCT * FROM order_headers), i AS (SELECT DISTINCT * FROM order_items)
SELECT p.seller_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.status,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       CAST(sum(i.subtotal) AS DECIMAL(18,2)) AS revenue
FROM i
JOIN o ON o.order_id = i.order_id AND o.order_date = i.order_date
JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
