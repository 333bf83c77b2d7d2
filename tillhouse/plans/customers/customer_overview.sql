WITH one_order AS (
    SELECT id, max(customer_id) AS customer_id, max(created_at) AS created_at
    FROM customer_orders WHERE id IS NOT NULL GROUP BY id
),
one_product AS (
    SELECT id, max(name) AS name, max(price) AS price, max(category_id) AS category_id,
           max(supplier_id) AS supplier_id
    FROM products WHERE id IS NOT NULL GROUP BY id
),
bought AS (
    SELECT o.customer_id, p.category_id, count(*) AS lines, sum(i.amount * p.price) AS revenue
    FROM order_items i JOIN one_order o ON o.id = i.order_id JOIN one_product p ON p.id = i.product_id
    GROUP BY ALL
)
SELECT c.id AS customer_id,
       (SELECT count(*) FROM one_order WHERE customer_id = c.id) AS orders,
       (SELECT min(created_at) FROM one_order WHERE customer_id = c.id) AS first_order_at,
       (SELECT max(created_at) FROM one_order WHERE customer_id = c.id) AS last_order_at,
       coalesce((SELECT sum(revenue) FROM bought WHERE customer_id = c.id), 0)::DOUBLE AS revenue,
       (SELECT first(category_id ORDER BY lines DESC, category_id) FROM bought
        WHERE customer_id = c.id AND category_id IS NOT NULL) AS top_category_id,
       (SELECT count(*) FROM login_attempts WHERE customer_id = c.id AND login_successful) AS successful_logins,
       (SELECT count(*) FROM login_attempts WHERE customer_id = c.id AND NOT login_successful) AS failed_logins,
       (SELECT max(attempted_at) FROM login_attempts WHERE customer_id = c.id AND login_successful)
           AS last_login_at
FROM (SELECT DISTINCT id FROM customers WHERE id IS NOT NULL) c
