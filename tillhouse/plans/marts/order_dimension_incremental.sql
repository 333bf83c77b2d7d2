SELECT date_trunc('month', o.created_at)::DATE AS month,
       count(*) FILTER (greatest(i.loaded_at, o.loaded_at) < TIMESTAMP '2024-06-01') AS rows_before,
       count(*) AS rows_after, coalesce(sum(i.amount), 0)::BIGINT AS units_after,
       bool_or(greatest(i.loaded_at, o.loaded_at) >= TIMESTAMP '2024-06-01') AS touched
FROM order_items i JOIN customer_orders o ON o.id = i.order_id
GROUP BY ALL
