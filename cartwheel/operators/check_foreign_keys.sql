-- Distinct child rows whose non-null reference finds no parent row.
WITH c AS (SELECT DISTINCT * FROM categories), p AS (SELECT DISTINCT * FROM products),
     pp AS (SELECT DISTINCT * FROM promotion_products), o AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items),
     k AS (
  SELECT 'categories' AS table_name, 'fk:parent_category_id' AS rule,
         (SELECT count(*) FROM c WHERE parent_category_id IS NOT NULL
            AND parent_category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)) AS n
  UNION ALL SELECT 'products', 'fk:category_id', (SELECT count(*) FROM p WHERE category_id IS NOT NULL
            AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL))
  UNION ALL SELECT 'products', 'fk:brand_id', (SELECT count(*) FROM p WHERE brand_id IS NOT NULL
            AND brand_id NOT IN (SELECT brand_id FROM brands WHERE brand_id IS NOT NULL))
  UNION ALL SELECT 'products', 'fk:seller_id', (SELECT count(*) FROM p WHERE seller_id IS NOT NULL
            AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL))
  UNION ALL SELECT 'promotion_products', 'fk:promotion_id', (SELECT count(*) FROM pp WHERE promotion_id IS NOT NULL
            AND promotion_id NOT IN (SELECT promotion_id FROM promotions WHERE promotion_id IS NOT NULL))
  UNION ALL SELECT 'promotion_products', 'fk:product_id', (SELECT count(*) FROM pp WHERE product_id IS NOT NULL
            AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
  UNION ALL SELECT 'order_headers', 'fk:shopper_id', (SELECT count(*) FROM o WHERE shopper_id IS NOT NULL
            AND shopper_id NOT IN (SELECT shopper_id FROM shoppers WHERE shopper_id IS NOT NULL))
  UNION ALL SELECT 'order_items', 'fk:order_id,order_date', (SELECT count(*) FROM i
            WHERE order_id IS NOT NULL AND order_date IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = i.order_id AND h.order_date = i.order_date))
  UNION ALL SELECT 'order_items', 'fk:product_id', (SELECT count(*) FROM i WHERE product_id IS NOT NULL
            AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)))
SELECT table_name, rule, CAST(n AS BIGINT) AS violation_count FROM k ORDER BY table_name, rule
