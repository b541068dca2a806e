-- Per product, distinct items sold at a unit price other than the list price.
SELECT i.product_id, p.price AS list_price,
       CAST(count_if(i.unit_price <> p.price) AS BIGINT) AS drift_items,
       CAST(count(*) AS BIGINT) AS all_items,
       min(CASE WHEN i.unit_price <> p.price THEN i.unit_price END) AS min_unit_price,
       max(CASE WHEN i.unit_price <> p.price THEN i.unit_price END) AS max_unit_price
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2 HAVING count_if(i.unit_price <> p.price) > 0
ORDER BY 1
