-- Per seller and month: units in any status, units in cancelled or returned orders, and their share.
WITH o AS (SELECT DISTINCT * FROM order_headers), i AS (SELECT DISTINCT * FROM order_items),
     m AS (SELECT p.seller_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
                  sum(i.quantity) AS units_sold,
                  sum(CASE WHEN o.status IN ('CANCELLED', 'RETURNED') THEN i.quantity ELSE 0 END) AS reversed_units
           FROM i JOIN o ON o.order_id = i.order_id AND o.order_date = i.order_date
           JOIN products p ON p.product_id = i.product_id
           GROUP BY 1, 2)
SELECT seller_id, month, CAST(units_sold AS BIGINT) AS units_sold, CAST(reversed_units AS BIGINT) AS reversed_units,
       CASE WHEN units_sold = 0 THEN NULL
            ELSE CAST(sign(reversed_units * units_sold)
                      * ((2 * abs(reversed_units) * 10000 + abs(units_sold)) // (2 * abs(units_sold))) / 100
                      AS DECIMAL(7,2)) END AS reversed_share_pct
FROM m ORDER BY 1, 2
