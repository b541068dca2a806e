-- The order with the largest stored total, ties by lower order id, null totals last.
WITH o AS (SELECT DISTINCT * FROM order_headers)
SELECT order_id, shopper_id, order_date, status, total_amount
FROM o
ORDER BY total_amount DESC NULLS LAST, order_id
LIMIT 1
