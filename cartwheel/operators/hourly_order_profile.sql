-- Orders and revenue-status orders by ISO weekday and hour of the stored order time.
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(hour(order_date) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count_if(status IN ('PAID', 'SHIPPED', 'DELIVERED')) AS BIGINT) AS paid_orders,
       CAST(coalesce(sum(CASE WHEN status IN ('PAID', 'SHIPPED', 'DELIVERED') THEN total_amount END), 0)
            AS DECIMAL(18,2)) AS paid_amount
FROM (SELECT DISTINCT * FROM order_headers)
GROUP BY 1, 2 ORDER BY 1, 2
