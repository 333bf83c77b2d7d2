WITH sales AS (
    SELECT i.product_id, i.order_id, o.created_at
    FROM order_items i JOIN customer_orders o ON o.id = i.order_id
    WHERE i.amount > 0 AND o.created_at IS NOT NULL
)
SELECT p.id AS product_id, max(s.created_at) AS last_sold_at, count(DISTINCT s.order_id) AS past_orders
FROM products p LEFT JOIN sales s ON s.product_id = p.id
WHERE p.id IS NOT NULL GROUP BY p.id
HAVING count(*) FILTER (s.created_at >= TIMESTAMP '2024-04-01') = 0
