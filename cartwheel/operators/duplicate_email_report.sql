-- Addresses shared by two or more shoppers once surrounding white space and case are ignored.
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key,
       CAST(count(DISTINCT shopper_id) AS BIGINT) AS shopper_count,
       CAST(count(DISTINCT email) AS BIGINT) AS exact_variants,
       min(shopper_id) AS first_shopper_id
FROM (SELECT DISTINCT shopper_id, email FROM shoppers WHERE email IS NOT NULL)
GROUP BY 1 HAVING count(DISTINCT shopper_id) >= 2
ORDER BY 1
