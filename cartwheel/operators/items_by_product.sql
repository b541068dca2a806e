-- Every distinct item of the lowest product id.
SELECT DISTINCT order_item_id, order_id, order_date, quantity, unit_price, subtotal
FROM order_items
WHERE product_id = (SELECT min(product_id) FROM products)
