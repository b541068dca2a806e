-- Stored rows per dimension and fact table, repeats included.
SELECT 'brands' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM brands
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'shoppers', count(*) FROM shoppers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'promotions', count(*) FROM promotions
UNION ALL SELECT 'promotion_products', count(*) FROM promotion_products
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_items', count(*) FROM order_items
