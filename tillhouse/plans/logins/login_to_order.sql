WITH one_order AS (
    SELECT id, max(customer_id) AS customer_id, max(created_at) AS created_at
    FROM customer_orders WHERE id IS NOT NULL GROUP BY id
),
linked AS (
    SELECT o.id AS order_id, o.customer_id, o.created_at, max(l.attempted_at) AS login_at
    FROM one_order o
    LEFT JOIN (FROM login_attempts WHERE login_successful) l
        ON l.customer_id = o.customer_id AND l.attempted_at <= o.created_at
    GROUP BY ALL
)
SELECT *, (epoch_us(created_at) - epoch_us(login_at)) // 1000000 AS wait_seconds,
       coalesce(created_at < login_at + INTERVAL 1 HOUR, false) AS within_hour
FROM linked
