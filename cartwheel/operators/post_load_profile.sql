-- Stored order and item counts, items per order, and extremes of date and total.
WITH n AS (SELECT (SELECT count(*) FROM order_headers) AS orders, (SELECT count(*) FROM order_items) AS items)
SELECT CAST(orders AS BIGINT) AS order_count, CAST(items AS BIGINT) AS order_item_count,
       CASE WHEN orders = 0 THEN NULL
            ELSE CAST(((2 * items * 100 + orders) // (2 * orders)) / 100 AS DECIMAL(18,2)) END AS avg_items_per_order,
       (SELECT min(order_date) FROM order_headers) AS min_order_date,
       (SELECT max(order_date) FROM order_headers) AS max_order_date,
       (SELECT min(total_amount) FROM order_headers) AS min_total,
       (SELECT max(total_amount) FROM order_headers) AS max_total
FROM n
