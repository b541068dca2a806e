-- Every stored order header with its partition month, null outside 2025-01 .. 2025-05.
SELECT order_id, shopper_id, order_date, status, total_amount, created_at,
       CASE WHEN order_date >= TIMESTAMP '2025-01-01 00:00:00' AND order_date < TIMESTAMP '2025-06-01 00:00:00'
            THEN strftime(order_date, '%Y-%m') END AS order_month
FROM order_headers
