-- Shoppers by month of first paid order, and how many have a paid order in each later month.
WITH a AS (SELECT DISTINCT shopper_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM order_headers WHERE status IN ('PAID', 'SHIPPED', 'DELIVERED') AND shopper_id IS NOT NULL),
     c AS (SELECT shopper_id, min(month) AS cohort_month FROM a GROUP BY 1),
     sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_shoppers,
       CAST(any_value(sizes.cohort_size) AS BIGINT) AS cohort_size
FROM a JOIN c ON c.shopper_id = a.shopper_id JOIN sizes ON sizes.cohort_month = c.cohort_month
GROUP BY 1, 2 ORDER BY 1, 2
