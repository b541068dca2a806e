-- Distinct orders dated in March 2025, any status.
SELECT CAST(count(*) AS BIGINT) AS order_count
FROM (SELECT DISTINCT * FROM order_headers)
WHERE order_date >= TIMESTAMP '2025-03-01 00:00:00' AND order_date < TIMESTAMP '2025-04-01 00:00:00'
