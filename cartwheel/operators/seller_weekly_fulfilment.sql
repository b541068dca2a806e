WITH sold AS (
    SELECT DISTINCT seller_id, order_id, order_date
    FROM order_items JOIN (SELECT DISTINCT order_id, order_date FROM order_headers) USING (order_id, order_date) JOIN products USING (product_id)
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM order_status_history h
        WHERE h.order_id = sold.order_id AND h.status = 'DELIVERED' AND h.changed_at BETWEEN sold.order_date AND sold.order_date + INTERVAL 168 HOUR
    ) AS delivered FROM sold
)
SELECT date_trunc('week', order_date)::DATE AS week_start, seller_id, count(*) AS order_count, count(*) FILTER (delivered) AS delivered_count,
       round(100 * count(*) FILTER (delivered)::DECIMAL(18, 6) / count(*), 2)::DECIMAL(7, 2) AS delivered_percentage
FROM marked GROUP BY ALL
