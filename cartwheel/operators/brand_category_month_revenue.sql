-- Revenue-status units and revenue by month, brand and category with subtotals, 2025-01-01 to 2025-05-31.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items),
     lines AS (
       SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, p.brand_id, p.category_id,
              i.quantity, i.subtotal
       FROM i
       JOIN o ON o.order_id = i.order_id AND o.order_date = i.order_date
       JOIN products p ON p.product_id = i.product_id
       WHERE o.status IN ('PAID', 'SHIPPED', 'DELIVERED')
         AND o.order_date >= TIMESTAMP '2025-01-01 00:00:00'
         AND o.order_date < TIMESTAMP '2025-06-01 00:00:00')
SELECT CASE grouping(month, brand_id, category_id)
         WHEN 0 THEN 'detail' WHEN 1 THEN 'brand' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       month, brand_id, category_id,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(subtotal) AS DECIMAL(18,2)) AS revenue
FROM lines
GROUP BY ROLLUP (month, brand_id, category_id)
ORDER BY month NULLS LAST, brand_id NULLS LAST, category_id NULLS LAST
