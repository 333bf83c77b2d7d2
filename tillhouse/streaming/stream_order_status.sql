SELECT *, (count(DISTINCT status) OVER (PARTITION BY id))::INT AS statuses_seen
FROM customer_orders WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY loaded_at DESC, customer_id DESC NULLS LAST, status DESC NULLS LAST,
    created_at DESC NULLS LAST) = 1
