-- Orders, units and item revenue per seller in March 2025, any status.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT p.seller_id,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS order_count,
       CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       CAST(sum(i.subtotal) AS DECIMAL(18,2)) AS revenue
FROM i
JOIN o ON o.order_id = i.order_id AND o.order_date = i.order_date
JOIN products p ON p.product_id = i.product_id
WHERE o.order_date >= TIMESTAMP '2025-03-01 00:00:00'
  AND o.order_date < TIMESTAMP '2025-04-01 00:00:00'
GROUP BY p.seller_id
ORDER BY revenue DESC, p.seller_id
