-- Stored order headers per monthly partition of 2025-01 .. 2025-05, others in the default partition.
SELECT CASE WHEN order_date >= TIMESTAMP '2025-01-01 00:00:00' AND order_date < TIMESTAMP '2025-06-01 00:00:00'
            THEN 'order_headers_' || strftime(order_date, '%Y_%m') ELSE 'order_headers_default' END AS partition_name,
       CAST(count(*) AS BIGINT) AS row_count
FROM order_headers GROUP BY 1 ORDER BY 1
