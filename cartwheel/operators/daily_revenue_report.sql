-- Revenue-status orders, units and item revenue per day, 2025-01-01 to 2025-05-31.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(o.order_date AS DATE) AS report_date,
       CAST(count(DISTINCT (o.order_id, o.order_date)) AS BIGINT) AS order_count,
       CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       CAST(sum(i.subtotal) AS DECIMAL(18,2)) AS revenue
FROM i
JOIN o ON o.order_id = i.order_id AND o.order_date = i.order_date
JOIN products p ON p.product_id = i.product_id
WHERE o.status IN ('PAID', 'SHIPPED', 'DELIVERED')
  AND o.order_date >= TIMESTAMP '2025-01-01 00:00:00'
  AND o.order_date < TIMESTAMP '2025-06-01 00:00:00'
GROUP BY 1
ORDER BY 1
