-- The 20 products with the most units over all distinct items.
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity_sold
FROM i
GROUP BY product_id
ORDER BY quantity_sold DESC, product_id
LIMIT 20
