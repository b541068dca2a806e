-- Stored statuses outside the declared six, with the declared status each matches once trimmed and upper-cased.
SELECT status, CAST(count(*) AS BIGINT) AS order_count,
       CASE WHEN upper(regexp_replace(status, '^\s+|\s+$', '', 'g'))
                 IN ('PLACED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
            THEN upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) END AS candidate
FROM (SELECT DISTINCT * FROM order_headers)
WHERE status IS NULL OR status NOT IN ('PLACED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
GROUP BY status ORDER BY status NULLS LAST
