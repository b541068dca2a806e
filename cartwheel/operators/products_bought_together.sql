WITH orders AS (
    SELECT DISTINCT order_id, order_date FROM order_headers WHERE status IN ('PAID', 'SHIPPED', 'DELIVERED')
), lines AS (
    SELECT DISTINCT order_id, order_date, product_id FROM order_items JOIN orders USING (order_id, order_date)
), single AS (
    SELECT product_id, count(*) AS n FROM lines GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.order_date = b.order_date AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, pair_orders, a.n AS orders_a, b.n AS orders_b,
       pair_orders * (SELECT count(*) FROM (SELECT DISTINCT order_id, order_date FROM lines)) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
