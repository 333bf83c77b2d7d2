WITH one_order AS (
    SELECT id, max(customer_id) AS customer_id, max(created_at) AS created_at
    FROM customer_orders WHERE id IS NOT NULL GROUP BY id
),
one_product AS (
    SELECT id, max(name) AS name, max(price) AS price, max(category_id) AS category_id,
           max(supplier_id) AS supplier_id
    FROM products WHERE id IS NOT NULL GROUP BY id
),
one_coupon AS (SELECT id, max(discount_percent) AS discount_percent FROM coupons GROUP BY id),
priced AS (
    SELECT i.*, p.price, p.category_id, c.discount_percent, coalesce(i.amount * p.price, 0) AS gross,
           coalesce((i.amount * c.discount_percent) * p.price * 0.01, 0) AS discount
    FROM order_items i
    LEFT JOIN one_product p ON p.id = i.product_id
    LEFT JOIN one_coupon c ON c.id = i.coupon_id
)
SELECT o.id AS order_id, o.customer_id, o.created_at, count(i.order_id) AS lines,
       count(i.order_id) - count(i.amount * i.price) AS unpriced_lines,
       coalesce(sum(i.amount), 0)::BIGINT AS units, coalesce(sum(i.gross), 0)::DOUBLE AS gross,
       coalesce(sum(i.discount), 0)::DOUBLE AS discount, coalesce(sum(i.gross - i.discount), 0)::DOUBLE AS net
FROM one_order o LEFT JOIN priced i ON i.order_id = o.id
GROUP BY ALL
