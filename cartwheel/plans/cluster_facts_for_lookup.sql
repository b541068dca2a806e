-- The clustered copy holds exactly the stored order items.
SELECT * FROM order_items
