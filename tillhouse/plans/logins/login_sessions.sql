WITH attempts AS (
    SELECT DISTINCT id, customer_id, login_successful, attempted_at
    FROM login_attempts WHERE customer_id IS NOT NULL AND attempted_at IS NOT NULL
),
marked AS (
    SELECT *, coalesce(attempted_at > lag(attempted_at) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM attempts WINDOW in_order AS (PARTITION BY customer_id ORDER BY attempted_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY attempted_at) AS session_no
    FROM marked
)
SELECT customer_id, min(attempted_at) AS session_start, max(attempted_at) AS session_end, count(*) AS attempts,
       count(*) FILTER (login_successful) AS successes, count(*) FILTER (NOT login_successful) AS failures,
       session_no,
       (epoch_us(min(attempted_at))
        - lag(epoch_us(max(attempted_at))) OVER (PARTITION BY customer_id ORDER BY session_no)) // 1000000
           AS seconds_away
FROM numbered GROUP BY customer_id, session_no
