WITH RECURSIVE held AS (
    SELECT DISTINCT shopper_id, 'email' AS kind, lower(trim(email)) AS value FROM shoppers WHERE trim(email) <> ''
    UNION
    SELECT DISTINCT shopper_id, 'phone', lower(trim(phone)) FROM shoppers WHERE trim(phone) <> ''
), links AS (
    SELECT DISTINCT a.shopper_id AS a, b.shopper_id AS b FROM held a JOIN held b USING (kind, value)
), reach AS (
    SELECT DISTINCT shopper_id, shopper_id AS other FROM shoppers
    UNION
    SELECT r.shopper_id, l.b FROM reach r JOIN links l ON l.a = r.other
), kept AS (
    SELECT shopper_id, min(other) AS kept_shopper_id, count(*) AS group_size FROM reach GROUP BY shopper_id
)
SELECT shopper_id, kept_shopper_id, group_size,
       coalesce((SELECT count(DISTINCT order_id) FROM order_headers o WHERE o.shopper_id = kept.shopper_id), 0) AS order_count
FROM kept
