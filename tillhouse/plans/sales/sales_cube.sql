WITH one_order AS (
    SELECT id, max(customer_id) AS customer_id, max(created_at) AS created_at
    FROM customer_orders WHERE id IS NOT NULL GROUP BY id
),
one_product AS (
    SELECT id, max(name) AS name, max(price) AS price, max(category_id) AS category_id,
           max(supplier_id) AS supplier_id
    FROM products WHERE id IS NOT NULL GROUP BY id
),
sold AS (
    SELECT date_trunc('month', o.created_at)::DATE AS month, p.category_id, p.supplier_id, i.order_id, i.amount,
           p.price
    FROM order_items i JOIN one_order o ON o.id = i.order_id JOIN one_product p ON p.id = i.product_id
)
SELECT grouping(month, category_id, supplier_id)::INT AS level, month, category_id, supplier_id,
       count(DISTINCT order_id) AS orders, coalesce(sum(amount), 0)::BIGINT AS units,
       coalesce(sum(amount * price), 0)::DOUBLE AS revenue
FROM sold GROUP BY CUBE (month, category_id, supplier_id) HAVING count(*) > 0
