WITH latest AS (
    SELECT * FROM customer_orders WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY loaded_at DESC, customer_id DESC NULLS LAST, status DESC NULLS LAST,
        created_at DESC NULLS LAST) = 1
),
mix AS (
    SELECT date_trunc('month', created_at)::DATE AS month,
           coalesce(nullif(upper(trim(status, ' ')), ''), 'UNKNOWN') AS status, count(*) AS orders
    FROM latest GROUP BY 1, 2
)
SELECT *, orders / sum(orders) OVER (PARTITION BY month) AS share FROM mix
