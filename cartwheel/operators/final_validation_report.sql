-- Closing checks: stored counts, item group spread, orphans, mismatched totals and March 2025 orders.
WITH o AS (SELECT DISTINCT * FROM order_headers), i AS (SELECT DISTINCT * FROM order_items),
     g AS (SELECT order_id, order_date, count(*) AS n, sum(subtotal) AS item_total FROM i GROUP BY 1, 2)
SELECT CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS order_count,
       CAST((SELECT count(*) FROM order_items) AS BIGINT) AS order_item_count,
       CAST((SELECT min(n) FROM g) AS BIGINT) AS min_items,
       CAST((SELECT max(n) FROM g) AS BIGINT) AS max_items,
       (SELECT CASE WHEN count(*) = 0 THEN NULL
                    ELSE CAST(((2 * sum(n) * 100 + count(*)) // (2 * count(*))) / 100 AS DECIMAL(18,2)) END FROM g) AS avg_items,
       CAST((SELECT count(*) FROM i WHERE NOT EXISTS (
              SELECT 1 FROM o WHERE o.order_id = i.order_id AND o.order_date = i.order_date)) AS BIGINT) AS orphan_order_items,
       CAST((SELECT count(*) FROM o JOIN g ON g.order_id = o.order_id AND g.order_date = o.order_date
             WHERE o.total_amount <> g.item_total) AS BIGINT) AS mismatched_totals,
       CAST((SELECT count(*) FROM o WHERE order_date >= TIMESTAMP '2025-03-01 00:00:00'
                                    AND order_date < TIMESTAMP '2025-04-01 00:00:00') AS BIGINT) AS march_order_count
