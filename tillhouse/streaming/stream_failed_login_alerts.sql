WITH attempts AS (
    SELECT DISTINCT id, customer_id, login_successful, attempted_at
    FROM login_attempts WHERE customer_id IS NOT NULL AND attempted_at IS NOT NULL
),
windows AS (
    SELECT customer_id, attempted_at,
           time_bucket(INTERVAL 5 MINUTE, attempted_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM attempts WHERE NOT login_successful
)
SELECT customer_id, window_start, count(*) AS failures, max(attempted_at) AS last_failure_at
FROM windows GROUP BY ALL HAVING failures >= 5
