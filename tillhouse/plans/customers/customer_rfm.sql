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
buyers AS (
    SELECT customer_id, (max(max(created_at)::DATE) OVER () - max(created_at)::DATE)::INT AS recency_days,
           count(*) AS orders, sum(revenue) AS revenue
    FROM valued WHERE customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, recency_days, orders, revenue::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY buyers.revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
