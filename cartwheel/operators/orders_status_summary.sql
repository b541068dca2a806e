-- Orders, stored amount and share of the order count per stored status, 2025-01-01 to 2025-05-31.
WITH o AS (SELECT DISTINCT * FROM order_headers
           WHERE order_date >= TIMESTAMP '2025-01-01 00:00:00'
             AND order_date < TIMESTAMP '2025-06-01 00:00:00'),
     s AS (SELECT status, count(*) AS order_count, sum(total_amount) AS total_amount FROM o GROUP BY status),
     t AS (SELECT count(*) AS n FROM o)
SELECT s.status, CAST(s.order_count AS BIGINT) AS order_count,
       CAST(s.total_amount AS DECIMAL(18,2)) AS total_amount,
       CAST(((2 * s.order_count * 10000 + t.n) // (2 * t.n)) / 100 AS DECIMAL(7,2)) AS percentage
FROM s, t
ORDER BY s.order_count DESC, s.status
