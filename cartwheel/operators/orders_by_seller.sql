-- Distinct March 2025 orders holding at least one product of the lowest seller id.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT DISTINCT o.order_id, o.shopper_id, o.order_date, o.status, o.total_amount
FROM o
JOIN i ON i.order_id = o.order_id AND i.order_date = o.order_date
JOIN products p ON p.product_id = i.product_id
WHERE p.seller_id = (SELECT min(seller_id) FROM sellers)
  AND o.order_date >= TIMESTAMP '2025-03-01 00:00:00'
  AND o.order_date < TIMESTAMP '2025-04-01 00:00:00'
ORDER BY o.order_date, o.order_id
