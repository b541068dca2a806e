-- One line per seller: products listed and sold, units, revenue, cancelled or returned units.
WITH i AS (SELECT DISTINCT * FROM order_items), o AS (SELECT DISTINCT * FROM order_headers),
     p AS (SELECT DISTINCT product_id, seller_id FROM products WHERE product_id IS NOT NULL),
     listed AS (SELECT seller_id, count(DISTINCT product_id) AS products_listed FROM p GROUP BY 1),
     sold AS (SELECT p.seller_id, count(DISTINCT i.product_id) AS products_sold, sum(i.quantity) AS units_sold,
                     sum(i.subtotal) AS revenue
              FROM i JOIN p ON p.product_id = i.product_id GROUP BY 1),
     rev AS (SELECT p.seller_id, sum(i.quantity) AS u
             FROM i JOIN p ON p.product_id = i.product_id
             JOIN o ON o.order_id = i.order_id AND o.order_date = i.order_date
             WHERE o.status IN ('CANCELLED', 'RETURNED') GROUP BY 1)
SELECT s.seller_id, s.seller_name,
       CAST(coalesce(l.products_listed, 0) AS BIGINT) AS products_listed,
       CAST(coalesce(sd.products_sold, 0) AS BIGINT) AS products_sold,
       CAST(coalesce(sd.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sd.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(r.u, 0) AS BIGINT) AS cancelled_or_returned_units
FROM (SELECT DISTINCT seller_id, seller_name FROM sellers) s
LEFT JOIN listed l ON l.seller_id = s.seller_id
LEFT JOIN sold sd ON sd.seller_id = s.seller_id
LEFT JOIN rev r ON r.seller_id = s.seller_id
ORDER BY s.seller_id
