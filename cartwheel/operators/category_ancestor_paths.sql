-- Each category's parent chain up to a root, a missing parent or a repeat, with depth and path.
WITH RECURSIVE c AS (SELECT DISTINCT category_id, category_name, parent_category_id FROM categories),
walk AS (
  SELECT category_id AS start_id, category_id AS node_id, parent_category_id AS next_id,
         [category_id] AS ids, [category_name] AS names
  FROM c
  UNION ALL
  SELECT w.start_id, p.category_id, p.parent_category_id, list_append(w.ids, p.category_id),
         list_append(w.names, p.category_name)
  FROM walk w JOIN c p ON p.category_id = w.next_id
  WHERE NOT list_contains(w.ids, p.category_id)
),
ends AS (
  SELECT start_id, ids, names, next_id,
         row_number() OVER (PARTITION BY start_id ORDER BY len(ids) DESC) AS r
  FROM walk)
SELECT start_id AS category_id, ids[len(ids)] AS root_category_id, CAST(len(ids) - 1 AS INTEGER) AS depth,
       array_to_string(list_reverse(names), ' > ') AS path,
       next_id IS NOT NULL AS broken
FROM ends WHERE r = 1
ORDER BY 1
