-- Distinct items over distinct orders, rounded once half away from zero.
WITH n AS (SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS items,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS orders)
SELECT CASE WHEN orders = 0 THEN NULL
            ELSE CAST(((2 * items * 100 + orders) // (2 * orders)) / 100 AS DECIMAL(18,2)) END AS avg_items_per_order
FROM n
