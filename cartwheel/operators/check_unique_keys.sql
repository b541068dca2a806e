-- Key values held by more than one stored row, per primary or unique key; keys with a null part ignored.
WITH k AS (
  SELECT 'brands' AS table_name, 'unique:brand_id' AS rule,
         (SELECT count(*) FROM (SELECT brand_id FROM brands WHERE brand_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS n
  UNION ALL SELECT 'categories', 'unique:category_id',
         (SELECT count(*) FROM (SELECT category_id FROM categories WHERE category_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'sellers', 'unique:seller_id',
         (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'shoppers', 'unique:shopper_id',
         (SELECT count(*) FROM (SELECT shopper_id FROM shoppers WHERE shopper_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'shoppers', 'unique:email',
         (SELECT count(*) FROM (SELECT email FROM shoppers WHERE email IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'products', 'unique:product_id',
         (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'promotions', 'unique:promotion_id',
         (SELECT count(*) FROM (SELECT promotion_id FROM promotions WHERE promotion_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'promotion_products', 'unique:promo_product_id',
         (SELECT count(*) FROM (SELECT promo_product_id FROM promotion_products WHERE promo_product_id IS NOT NULL
                                GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'promotion_products', 'unique:promotion_id,product_id',
         (SELECT count(*) FROM (SELECT promotion_id, product_id FROM promotion_products
                                WHERE promotion_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'order_headers', 'unique:order_id,order_date',
         (SELECT count(*) FROM (SELECT order_id, order_date FROM order_headers
                                WHERE order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'order_items', 'unique:order_item_id,order_date',
         (SELECT count(*) FROM (SELECT order_item_id, order_date FROM order_items
                                WHERE order_item_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1)))
SELECT table_name, rule, CAST(n AS BIGINT) AS violation_count FROM k ORDER BY table_name, rule
