WITH one_order AS (
    SELECT id, max(customer_id) AS customer_id, max(created_at) AS created_at
    FROM customer_orders WHERE id IS NOT NULL GROUP BY id
),
one_product AS (SELECT id, max(price) AS price FROM products GROUP BY id),
valued AS (
    SELECT o.id, o.customer_id, o.created_at, coalesce(sum(i.amount * p.price), 0) AS revenue
    FROM one_order o
    LEFT JOIN order_items i ON i.order_id = o.id
    LEFT JOIN one_product p ON p.id = i.product_id
    GROUP BY ALL
),
latest AS (
    SELECT * FROM customers WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY loaded_at DESC, zip_code DESC NULLS LAST, gender DESC NULLS LAST) = 1
)
SELECT c.zip_code, c.gender, count(DISTINCT c.id) AS customers, count(DISTINCT o.customer_id) AS buyers,
       count(o.id) AS orders, coalesce(sum(o.revenue), 0)::DOUBLE AS revenue
FROM latest c LEFT JOIN valued o ON o.customer_id = c.id
GROUP BY ALL
