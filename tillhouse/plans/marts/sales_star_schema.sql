WITH one_order AS (
    SELECT id, max(customer_id) AS customer_id, max(created_at) AS created_at
    FROM customer_orders WHERE id IS NOT NULL GROUP BY id
),
product_keys AS (
    SELECT id, max(price) AS price, row_number() OVER (ORDER BY id) AS number
    FROM products WHERE id IS NOT NULL GROUP BY id
),
customer_keys AS (
    SELECT id, row_number() OVER (ORDER BY id) AS number FROM customers WHERE id IS NOT NULL GROUP BY id
)
SELECT i.id AS order_item_id, i.order_id, coalesce(strftime(o.created_at, '%Y%m%d')::INT, 0) AS date_key,
       coalesce(c.number, 0) AS customer_key, coalesce(p.number, 0) AS product_key, i.amount,
       (i.amount * p.price)::DOUBLE AS revenue
FROM order_items i
LEFT JOIN one_order o ON o.id = i.order_id
LEFT JOIN customer_keys c ON c.id = o.customer_id
LEFT JOIN product_keys p ON p.id = i.product_id
