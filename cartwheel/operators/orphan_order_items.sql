-- Distinct items with no header of equal order_id and order_date.
SELECT CAST(count(*) AS BIGINT) AS orphan_order_items
FROM (SELECT DISTINCT * FROM order_items) i
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id AND o.order_date = i.order_date)
