WITH active AS (
    SELECT DISTINCT customer_id, attempted_at::DATE AS day
    FROM login_attempts WHERE login_successful AND customer_id IS NOT NULL AND attempted_at IS NOT NULL
),
counted AS (
    SELECT d.day, count(*) FILTER (a.day = d.day) AS active_1d,
           count(DISTINCT a.customer_id) FILTER (a.day >= d.day - 6) AS active_7d,
           count(DISTINCT a.customer_id) AS active_30d
    FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 29 AND d.day
    GROUP BY d.day
)
SELECT *, active_1d / active_30d AS stickiness FROM counted
