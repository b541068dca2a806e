-- Distinct orders and gross stored value per month, any status.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS gross_value
FROM (SELECT DISTINCT * FROM order_headers)
GROUP BY 1 ORDER BY 1
