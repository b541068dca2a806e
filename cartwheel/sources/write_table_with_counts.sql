-- A replace with the stored order items, then an append of them again.
SELECT 1 AS call, 'replace' AS mode, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_in_table
FROM order_items
UNION ALL
SELECT 2, 'append', CAST(count(*) AS BIGINT), CAST(2 * count(*) AS BIGINT) FROM order_items
