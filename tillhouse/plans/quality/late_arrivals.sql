WITH feeds AS (
    SELECT 'customer_orders' AS feed, created_at AS happened_at, loaded_at FROM customer_orders
    UNION ALL SELECT 'login_attempts', attempted_at, loaded_at FROM login_attempts
),
delays AS (
    SELECT feed, happened_at::DATE AS event_day,
           floor((epoch_us(loaded_at) - epoch_us(happened_at)) / 1000000)::BIGINT AS delay
    FROM feeds WHERE happened_at IS NOT NULL
)
SELECT feed, event_day, count(*) AS row_count, count(*) FILTER (delay > 172800) AS late_rows,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_delay,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM delays GROUP BY feed, event_day
