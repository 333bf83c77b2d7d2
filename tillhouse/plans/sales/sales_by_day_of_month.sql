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
)
SELECT strftime(created_at, '%d') AS day, count(DISTINCT created_at::DATE) AS dates, count(*) AS orders,
       sum(revenue)::DOUBLE AS revenue,
       sum(revenue)::DOUBLE / nullif(count(DISTINCT created_at::DATE), 0) AS revenue_per_date
FROM valued GROUP BY ALL
