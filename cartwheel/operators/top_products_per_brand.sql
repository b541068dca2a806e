-- Best-selling products per brand, 2025-01-01 to 2025-05-31, dense rank by units then revenue, top 10 ranks.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items),
     per_product AS (
       SELECT p.brand_id, i.product_id, sum(i.quantity) AS quantity_sold, sum(i.subtotal) AS revenue
       FROM i
       JOIN o ON o.order_id = i.order_id AND o.order_date = i.order_date
       JOIN products p ON p.product_id = i.product_id
       WHERE o.status IN ('PAID', 'SHIPPED', 'DELIVERED')
         AND o.order_date >= TIMESTAMP '2025-01-01 00:00:00'
         AND o.order_date < TIMESTAMP '2025-06-01 00:00:00'
       GROUP BY 1, 2),
     ranked AS (
       SELECT *, dense_rank() OVER (PARTITION BY brand_id ORDER BY quantity_sold DESC, revenue DESC) AS r
       FROM per_product)
SELECT brand_id, product_id, CAST(quantity_sold AS BIGINT) AS quantity_sold,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(r AS BIGINT) AS rank_in_brand
FROM ranked WHERE r <= 10
ORDER BY brand_id, rank_in_brand, product_id
