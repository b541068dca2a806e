-- Distinct orders with items whose stored total differs from their exact item subtotal sum.
WITH t AS (SELECT order_id, order_date, sum(subtotal) AS item_total
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1, 2)
SELECT CAST(count(*) AS BIGINT) AS mismatched_totals
FROM (SELECT DISTINCT * FROM order_headers) o
JOIN t ON t.order_id = o.order_id AND t.order_date = o.order_date
WHERE o.total_amount <> t.item_total
