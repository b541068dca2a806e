-- All-time distinct products, units and item revenue per seller, any status.
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT p.seller_id,
       CAST(count(DISTINCT i.product_id) AS BIGINT) AS distinct_products_sold,
       CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       CAST(sum(i.subtotal) AS DECIMAL(18,2)) AS revenue
FROM i JOIN products p ON p.product_id = i.product_id
GROUP BY p.seller_id
ORDER BY revenue DESC, p.seller_id
