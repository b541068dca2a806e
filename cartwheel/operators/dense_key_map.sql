-- Gap-free positions of distinct shopper ids and of distinct priced product ids, in id order.
SELECT 'shoppers' AS map_name, CAST(row_number() OVER (ORDER BY shopper_id) AS BIGINT) AS rn, shopper_id AS key_id
FROM (SELECT DISTINCT shopper_id FROM shoppers WHERE shopper_id IS NOT NULL)
UNION ALL
SELECT 'products', CAST(row_number() OVER (ORDER BY product_id) AS BIGINT), product_id
FROM (SELECT DISTINCT product_id FROM products WHERE price > 0 AND product_id IS NOT NULL)
