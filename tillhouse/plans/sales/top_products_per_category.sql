WITH one_product AS (
    SELECT id, max(name) AS name, max(price) AS price, max(category_id) AS category_id,
           max(supplier_id) AS supplier_id
    FROM products WHERE id IS NOT NULL GROUP BY id
),
one_category AS (SELECT id, max(name) AS name FROM product_categories GROUP BY id),
sold AS (
    SELECT k.name AS category, p.id AS product_id, p.name AS product_name,
           coalesce(sum(i.amount), 0)::BIGINT AS units, coalesce(sum(i.amount * p.price), 0) AS money
    FROM order_items i JOIN one_product p ON p.id = i.product_id JOIN one_category k ON k.id = p.category_id
    GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY money DESC, product_id))::INT AS place,
       product_id, product_name, units, money::DOUBLE AS revenue
FROM sold QUALIFY place <= 10
