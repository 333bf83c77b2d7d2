WITH matches AS (
    SELECT p.supplier_id, s.name AS supplier_name, i.product_id, i.amount * p.price AS money,
           greatest(i.loaded_at, o.loaded_at) < TIMESTAMP '2024-06-01' AS is_old
    FROM order_items i
    JOIN customer_orders o ON o.id = i.order_id
    JOIN products p ON p.id = i.product_id
    JOIN suppliers s ON s.id = p.supplier_id
),
marts AS (
    SELECT supplier_id, supplier_name,
           nullif(count(DISTINCT product_id) FILTER (is_old), 0) AS old_products,
           count(DISTINCT product_id) AS new_products,
           (sum(money) FILTER (is_old))::DOUBLE AS old_money, sum(money)::DOUBLE AS new_money
    FROM matches GROUP BY ALL
)
SELECT * FROM marts WHERE old_products IS DISTINCT FROM new_products OR old_money IS DISTINCT FROM new_money
