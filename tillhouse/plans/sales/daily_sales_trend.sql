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
calendar AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM valued
),
days AS (
    SELECT day, count(o.id) AS orders, coalesce(sum(o.revenue), 0) AS money
    FROM calendar LEFT JOIN valued o ON o.created_at::DATE = day GROUP BY day
)
SELECT day, orders, money::DOUBLE AS revenue, avg(money) OVER (ORDER BY day ROWS 6 PRECEDING) AS revenue_7d,
       (sum(money) OVER (PARTITION BY year(day) ORDER BY day))::DOUBLE AS revenue_ytd
FROM days
