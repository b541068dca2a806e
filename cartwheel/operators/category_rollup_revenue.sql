-- Revenue-status units and revenue per category, own and with all descendants, 2025-01-01 to 2025-05-31.
WITH RECURSIVE c AS (SELECT DISTINCT category_id, parent_category_id FROM categories),
walk AS (
  SELECT category_id AS start_id, category_id AS node_id, parent_category_id AS next_id, [category_id] AS ids FROM c
  UNION ALL
  SELECT w.start_id, p.category_id, p.parent_category_id, list_append(w.ids, p.category_id)
  FROM walk w JOIN c p ON p.category_id = w.next_id
  WHERE NOT list_contains(w.ids, p.category_id)
),
o AS (SELECT DISTINCT * FROM order_headers), i AS (SELECT DISTINCT * FROM order_items),
own AS (
  SELECT p.category_id, sum(i.quantity) AS u, sum(i.subtotal) AS r
  FROM i
  JOIN o ON o.order_id = i.order_id AND o.order_date = i.order_date
  JOIN products p ON p.product_id = i.product_id
  WHERE o.status IN ('PAID', 'SHIPPED', 'DELIVERED')
    AND o.order_date >= TIMESTAMP '2025-01-01 00:00:00' AND o.order_date < TIMESTAMP '2025-06-01 00:00:00'
  GROUP BY 1),
rolled AS (
  SELECT w.node_id AS category_id, sum(own.u) AS u, sum(own.r) AS r
  FROM walk w JOIN own ON own.category_id = w.start_id
  GROUP BY 1)
SELECT c.category_id,
       CAST(coalesce(own.u, 0) AS BIGINT) AS own_units, CAST(coalesce(own.r, 0) AS DECIMAL(18,2)) AS own_revenue,
       CAST(coalesce(rolled.u, 0) AS BIGINT) AS rolled_units, CAST(coalesce(rolled.r, 0) AS DECIMAL(18,2)) AS rolled_revenue
FROM (SELECT DISTINCT category_id FROM categories) c
LEFT JOIN own ON own.category_id = c.category_id
LEFT JOIN rolled ON rolled.category_id = c.category_id
ORDER BY 1
