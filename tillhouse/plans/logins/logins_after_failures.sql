WITH attempts AS (
    SELECT DISTINCT id, customer_id, login_successful, attempted_at
    FROM login_attempts WHERE customer_id IS NOT NULL AND attempted_at IS NOT NULL
),
runs AS (
    SELECT *, min(attempted_at) FILTER (login_successful)
                  OVER (PARTITION BY customer_id ORDER BY attempted_at DESC) AS success_at
    FROM attempts
)
SELECT customer_id, success_at, count(*) AS failures, min(attempted_at) AS first_failure_at
FROM runs WHERE NOT login_successful AND success_at IS NOT NULL
GROUP BY ALL HAVING failures >= 5
