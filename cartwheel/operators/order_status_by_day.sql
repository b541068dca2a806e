WITH days AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-05-31', INTERVAL 1 DAY))::DATE AS day
), changes AS (
    SELECT order_id, status, changed_at::DATE AS since,
           lead(changed_at::DATE) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS until
    FROM (SELECT DISTINCT * FROM order_status_history)
)
SELECT day, status, count(*) AS order_count
FROM days JOIN changes ON day >= since AND (until IS NULL OR day < until)
GROUP BY ALL
