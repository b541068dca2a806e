-- Item revenue per month and product over all distinct items, no date filter.
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_id,
       CAST(sum(subtotal) AS DECIMAL(18,2)) AS revenue
FROM i
GROUP BY 1, 2
ORDER BY 1, revenue DESC, product_id
