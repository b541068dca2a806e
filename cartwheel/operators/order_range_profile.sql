-- Extremes of order date and stored total.
SELECT min(order_date) AS min_order_date, max(order_date) AS max_order_date,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM order_headers
