-- Two snapshots: 2025-06-01 08:00 over 2025-01-01 .. 2025-05-31 and 2025-06-02 08:00 over 2025-02-01 .. 2025-05-31.
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE status IN ('PAID', 'SHIPPED', 'DELIVERED')),
     i AS (SELECT DISTINCT * FROM order_items),
     lines AS (SELECT o.order_id, o.order_date, i.quantity, i.subtotal
               FROM i JOIN o ON o.order_id = i.order_id AND o.order_date = i.order_date
               JOIN products p ON p.product_id = i.product_id),
     w AS (SELECT TIMESTAMP '2025-06-01 08:00:00' AS snapshot_at, TIMESTAMP '2025-01-01 00:00:00' AS lo
           UNION ALL SELECT TIMESTAMP '2025-06-02 08:00:00', TIMESTAMP '2025-02-01 00:00:00')
SELECT w.snapshot_at, CAST(date_trunc('month', l.order_date) AS DATE) AS month_start,
       CAST(count(DISTINCT (l.order_id, l.order_date)) AS BIGINT) AS order_count,
       CAST(sum(l.quantity) AS BIGINT) AS units_sold, CAST(sum(l.subtotal) AS DECIMAL(18,2)) AS revenue
FROM w JOIN lines l ON l.order_date >= w.lo AND l.order_date < TIMESTAMP '2025-06-01 00:00:00'
GROUP BY 1, 2 ORDER BY 1 DESC, 2
