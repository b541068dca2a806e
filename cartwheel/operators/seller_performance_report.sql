-- Per seller, 2025-01-01 to 2025-05-31: revenue-status orders, shoppers, products sold
-- (any status), units, revenue and revenue per order rounded half away from zero.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items),
     seller_orders AS (
       SELECT p.seller_id, o.order_id, o.order_date, o.shopper_id,
              sum(i.quantity) AS units, sum(i.subtotal) AS revenue
       FROM i
       JOIN o ON o.order_id = i.order_id AND o.order_date = i.order_date
       JOIN products p ON p.product_id = i.product_id
       WHERE o.status IN ('PAID', 'SHIPPED', 'DELIVERED')
         AND o.order_date >= TIMESTAMP '2025-01-01 00:00:00'
         AND o.order_date < TIMESTAMP '2025-06-01 00:00:00'
       GROUP BY 1, 2, 3, 4),
     per_seller AS (
       SELECT seller_id, count(*) AS order_count, count(DISTINCT shopper_id) AS customer_count,
              sum(units) AS units_sold, sum(revenue) AS revenue
       FROM seller_orders GROUP BY seller_id),
     seller_products AS (
       SELECT p.seller_id, count(DISTINCT i.product_id) AS distinct_products_sold
       FROM i JOIN products p ON p.product_id = i.product_id
       WHERE i.order_date >= TIMESTAMP '2025-01-01 00:00:00'
         AND i.order_date < TIMESTAMP '2025-06-01 00:00:00'
       GROUP BY p.seller_id)
SELECT s.seller_id,
       CAST(s.order_count AS BIGINT) AS order_count,
       CAST(s.customer_count AS BIGINT) AS customer_count,
       CAST(sp.distinct_products_sold AS BIGINT) AS distinct_products_sold,
       CAST(s.units_sold AS BIGINT) AS units_sold,
       CAST(s.revenue AS DECIMAL(18,2)) AS revenue,
       CAST(sign(s.revenue) * ((2 * abs(CAST(s.revenue * 100 AS HUGEINT)) + s.order_count) // (2 * s.order_count))
            / 100 AS DECIMAL(18,2)) AS average_revenue_per_order
FROM per_seller s JOIN seller_products sp ON sp.seller_id = s.seller_id
ORDER BY revenue DESC, s.seller_id
