-- Month by month change between the 2025-01-01 .. 2025-05-31 and 2025-02-01 .. 2025-05-31 snapshots.
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE status IN ('PAID', 'SHIPPED', 'DELIVERED')),
     i AS (SELECT DISTINCT * FROM order_items),
     lines AS (SELECT o.order_id, o.order_date, i.subtotal
               FROM i JOIN o ON o.order_id = i.order_id AND o.order_date = i.order_date
               JOIN products p ON p.product_id = i.product_id),
     r AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
                  count(DISTINCT (order_id, order_date)) AS n, sum(subtotal) AS rev
           FROM lines WHERE order_date >= TIMESTAMP '2025-01-01 00:00:00' AND order_date < TIMESTAMP '2025-06-01 00:00:00'
           GROUP BY 1),
     newer AS (SELECT * FROM r WHERE month_start >= DATE '2025-02-01')
SELECT coalesce(r.month_start, newer.month_start) AS month_start,
       CAST(r.rev AS DECIMAL(18,2)) AS old_revenue, CAST(newer.rev AS DECIMAL(18,2)) AS new_revenue,
       CAST(coalesce(newer.rev, 0) - coalesce(r.rev, 0) AS DECIMAL(18,2)) AS revenue_change,
       CAST(coalesce(newer.n, 0) - coalesce(r.n, 0) AS BIGINT) AS order_count_change
FROM r FULL OUTER JOIN newer ON newer.month_start = r.month_start
ORDER BY 1
