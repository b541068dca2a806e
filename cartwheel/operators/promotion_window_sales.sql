-- Revenue-status sales of each promoted product within its promotion's dates, inclusive.
WITH i AS (SELECT DISTINCT * FROM order_items),
     o AS (SELECT DISTINCT * FROM order_headers WHERE status IN ('PAID', 'SHIPPED', 'DELIVERED')),
     pairs AS (SELECT DISTINCT pp.promotion_id, pp.product_id, pr.start_date, pr.end_date
               FROM promotion_products pp JOIN promotions pr ON pr.promotion_id = pp.promotion_id
               WHERE pp.product_id IS NOT NULL),
     s AS (SELECT pairs.promotion_id, pairs.product_id, count(DISTINCT i.order_id) AS order_count,
                  sum(i.quantity) AS units_sold, sum(i.subtotal) AS revenue
           FROM pairs
           JOIN i ON i.product_id = pairs.product_id
                 AND CAST(i.order_date AS DATE) BETWEEN pairs.start_date AND pairs.end_date
           JOIN o ON o.order_id = i.order_id AND o.order_date = i.order_date
           GROUP BY 1, 2)
SELECT pairs.promotion_id, pairs.product_id,
       CAST(coalesce(s.order_count, 0) AS BIGINT) AS order_count,
       CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT promotion_id, product_id FROM pairs) pairs
LEFT JOIN s ON s.promotion_id = pairs.promotion_id AND s.product_id = pairs.product_id
ORDER BY 1, 2
