-- Revenue per month from stored order totals of revenue-status orders, all time.
WITH o AS (SELECT DISTINCT * FROM order_headers)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_revenue
FROM o
WHERE status IN ('PAID', 'SHIPPED', 'DELIVERED')
GROUP BY 1
ORDER BY 1
