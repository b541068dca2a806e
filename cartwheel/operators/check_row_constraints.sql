-- Distinct rows breaking each declared NOT NULL, length and CHECK rule, one row per (table, rule).
WITH b AS (SELECT DISTINCT * FROM brands), c AS (SELECT DISTINCT * FROM categories),
     s AS (SELECT DISTINCT * FROM sellers), sh AS (SELECT DISTINCT * FROM shoppers),
     p AS (SELECT DISTINCT * FROM products), pr AS (SELECT DISTINCT * FROM promotions),
     pp AS (SELECT DISTINCT * FROM promotion_products), o AS (SELECT DISTINCT * FROM order_headers),
     i AS (SELECT DISTINCT * FROM order_items),
     counts AS (
       SELECT 'brands' AS table_name, rule, violation_count FROM (
         SELECT count_if(brand_id IS NULL) AS "not_null:brand_id", count_if(brand_name IS NULL) AS "not_null:brand_name",
                count_if(created_at IS NULL) AS "not_null:created_at" FROM b
       ) UNPIVOT (violation_count FOR rule IN (COLUMNS(*)))
       UNION ALL
       SELECT 'categories', rule, violation_count FROM (
         SELECT count_if(category_id IS NULL) AS "not_null:category_id", count_if(category_name IS NULL) AS "not_null:category_name",
                count_if(level IS NULL) AS "not_null:level", count_if(created_at IS NULL) AS "not_null:created_at",
                count_if(NOT (level IN (1, 2))) AS "level_domain" FROM c
       ) UNPIVOT (violation_count FOR rule IN (COLUMNS(*)))
       UNION ALL
       SELECT 'sellers', rule, violation_count FROM (
         SELECT count_if(seller_id IS NULL) AS "not_null:seller_id", count_if(seller_name IS NULL) AS "not_null:seller_name",
                count_if(join_date IS NULL) AS "not_null:join_date", count_if(seller_type IS NULL) AS "not_null:seller_type",
                count_if(rating IS NULL) AS "not_null:rating", count_if(country IS NULL) AS "not_null:country",
                count_if(NOT (rating BETWEEN 0 AND 5)) AS "rating_range" FROM s
       ) UNPIVOT (violation_count FOR rule IN (COLUMNS(*)))
       UNION ALL
       SELECT 'shoppers', rule, violation_count FROM (
         SELECT count_if(shopper_id IS NULL) AS "not_null:shopper_id", count_if(shopper_name IS NULL) AS "not_null:shopper_name",
                count_if(email IS NULL) AS "not_null:email", count_if(join_date IS NULL) AS "not_null:join_date",
                count_if(country IS NULL) AS "not_null:country", count_if(created_at IS NULL) AS "not_null:created_at",
                count_if(is_active IS NULL) AS "not_null:is_active", count_if(length(email) > 180) AS "max_length:email" FROM sh
       ) UNPIVOT (violation_count FOR rule IN (COLUMNS(*)))
       UNION ALL
       SELECT 'products', rule, violation_count FROM (
         SELECT count_if(product_id IS NULL) AS "not_null:product_id", count_if(product_name IS NULL) AS "not_null:product_name",
                count_if(category_id IS NULL) AS "not_null:category_id", count_if(brand_id IS NULL) AS "not_null:brand_id",
                count_if(seller_id IS NULL) AS "not_null:seller_id", count_if(price IS NULL) AS "not_null:price",
                count_if(discount_price IS NULL) AS "not_null:discount_price", count_if(stock_qty IS NULL) AS "not_null:stock_qty",
                count_if(rating IS NULL) AS "not_null:rating", count_if(created_at IS NULL) AS "not_null:created_at",
                count_if(is_active IS NULL) AS "not_null:is_active", count_if(length(product_name) > 200) AS "max_length:product_name",
                count_if(NOT (price > 0)) AS "price_positive",
                count_if(NOT (discount_price > 0 AND discount_price <= price)) AS "discount_in_range",
                count_if(NOT (stock_qty >= 0)) AS "stock_nonnegative", count_if(NOT (rating BETWEEN 0 AND 5)) AS "rating_range"
         FROM p
       ) UNPIVOT (violation_count FOR rule IN (COLUMNS(*)))
       UNION ALL
       SELECT 'promotions', rule, violation_count FROM (
         SELECT count_if(promotion_id IS NULL) AS "not_null:promotion_id", count_if(promotion_name IS NULL) AS "not_null:promotion_name",
                count_if(promotion_type IS NULL) AS "not_null:promotion_type", count_if(discount_type IS NULL) AS "not_null:discount_type",
                count_if(discount_value IS NULL) AS "not_null:discount_value", count_if(start_date IS NULL) AS "not_null:start_date",
                count_if(end_date IS NULL) AS "not_null:end_date",
                count_if(NOT (discount_type IN ('percentage', 'fixed_amount'))) AS "discount_type_domain",
                count_if(NOT (discount_value > 0)) AS "discount_value_positive",
                count_if(NOT (end_date >= start_date)) AS "dates_ordered" FROM pr
       ) UNPIVOT (violation_count FOR rule IN (COLUMNS(*)))
       UNION ALL
       SELECT 'promotion_products', rule, violation_count FROM (
         SELECT count_if(promo_product_id IS NULL) AS "not_null:promo_product_id",
                count_if(promotion_id IS NULL) AS "not_null:promotion_id", count_if(product_id IS NULL) AS "not_null:product_id",
                count_if(created_at IS NULL) AS "not_null:created_at" FROM pp
       ) UNPIVOT (violation_count FOR rule IN (COLUMNS(*)))
       UNION ALL
       SELECT 'order_headers', rule, violation_count FROM (
         SELECT count_if(order_id IS NULL) AS "not_null:order_id", count_if(shopper_id IS NULL) AS "not_null:shopper_id",
                count_if(order_date IS NULL) AS "not_null:order_date", count_if(status IS NULL) AS "not_null:status",
                count_if(total_amount IS NULL) AS "not_null:total_amount", count_if(created_at IS NULL) AS "not_null:created_at",
                count_if(length(status) > 20) AS "max_length:status",
                count_if(NOT (status IN ('PLACED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED'))) AS "status_domain",
                count_if(NOT (total_amount >= 0)) AS "total_nonnegative",
                count_if(NOT (created_at >= order_date)) AS "created_after_order" FROM o
       ) UNPIVOT (violation_count FOR rule IN (COLUMNS(*)))
       UNION ALL
       SELECT 'order_items', rule, violation_count FROM (
         SELECT count_if(order_item_id IS NULL) AS "not_null:order_item_id", count_if(order_id IS NULL) AS "not_null:order_id",
                count_if(product_id IS NULL) AS "not_null:product_id", count_if(order_date IS NULL) AS "not_null:order_date",
                count_if(quantity IS NULL) AS "not_null:quantity", count_if(unit_price IS NULL) AS "not_null:unit_price",
                count_if(subtotal IS NULL) AS "not_null:subtotal", count_if(created_at IS NULL) AS "not_null:created_at",
                count_if(NOT (quantity > 0)) AS "quantity_positive", count_if(NOT (unit_price > 0)) AS "unit_price_positive",
                count_if(NOT (subtotal = quantity * unit_price)) AS "subtotal_matches",
                count_if(NOT (created_at >= order_date)) AS "created_after_order" FROM i
       ) UNPIVOT (violation_count FOR rule IN (COLUMNS(*))))
SELECT table_name, rule, CAST(violation_count AS BIGINT) AS violation_count FROM counts
ORDER BY table_name, rule
