-- Smallest, largest and mean size of (order_id, order_date) groups of distinct items.
WITH g AS (SELECT order_id, order_date, count(*) AS n FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1, 2)
SELECT CAST(min(n) AS BIGINT) AS min_items, CAST(max(n) AS BIGINT) AS max_items,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(((2 * sum(n) * 100 + count(*)) // (2 * count(*))) / 100 AS DECIMAL(18,2)) END AS avg_items
FROM g
