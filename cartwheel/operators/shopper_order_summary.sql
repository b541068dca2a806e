-- Per shopper who ordered: orders, revenue-status orders, amount spent on them, first and last order.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     g AS (SELECT shopper_id, count(*) AS order_count,
                  count_if(status IN ('PAID', 'SHIPPED', 'DELIVERED')) AS paid_order_count,
                  sum(CASE WHEN status IN ('PAID', 'SHIPPED', 'DELIVERED') THEN total_amount END) AS spent,
                  min(order_date) AS first_order_at, max(order_date) AS last_order_at
           FROM o GROUP BY shopper_id)
SELECT g.shopper_id, s.shopper_name, CAST(g.order_count AS BIGINT) AS order_count,
       CAST(g.paid_order_count AS BIGINT) AS paid_order_count,
       CAST(coalesce(g.spent, 0) AS DECIMAL(18,2)) AS total_spent, g.first_order_at, g.last_order_at
FROM g LEFT JOIN (SELECT DISTINCT shopper_id, shopper_name FROM shoppers) s ON s.shopper_id = g.shopper_id
