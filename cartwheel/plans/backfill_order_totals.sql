-- Distinct orders with total_amount set to their exact item subtotal sum; orders without items keep theirs.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     t AS (SELECT order_id, order_date, sum(subtotal) AS item_total FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1, 2)
SELECT o.order_id, o.shopper_id, o.order_date, o.status,
       CASE WHEN t.item_total IS NOT NULL THEN CAST(t.item_total AS DECIMAL(12,2)) ELSE o.total_amount END AS total_amount,
       o.created_at
FROM o LEFT JOIN t ON t.order_id = o.order_id AND t.order_date = o.order_date
