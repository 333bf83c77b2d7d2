WITH one_order AS (
    SELECT id, max(customer_id) AS customer_id, max(created_at) AS created_at
    FROM customer_orders WHERE id IS NOT NULL GROUP BY id
),
one_product AS (
    SELECT id, max(name) AS name, max(price) AS price, max(category_id) AS category_id,
           max(supplier_id) AS supplier_id
    FROM products WHERE id IS NOT NULL GROUP BY id
),
one_category AS (SELECT id, max(name) AS name FROM product_categories GROUP BY id),
one_coupon AS (SELECT id, max(discount_percent) AS discount_percent FROM coupons GROUP BY id),
priced AS (
    SELECT i.*, p.price, p.category_id, c.discount_percent, coalesce(i.amount * p.price, 0) AS gross,
           coalesce((i.amount * c.discount_percent) * p.price * 0.01, 0) AS discount
    FROM order_items i
    LEFT JOIN one_product p ON p.id = i.product_id
    LEFT JOIN one_coupon c ON c.id = i.coupon_id
),
months AS (
    SELECT k.name AS category, date_trunc('month', o.created_at)::DATE AS month,
           coalesce(sum(i.amount), 0)::BIGINT AS units, sum(i.gross)::DOUBLE AS gross,
           sum(i.discount)::DOUBLE AS discount, sum(i.gross - i.discount)::DOUBLE AS net
    FROM priced i JOIN one_order o ON o.id = i.order_id JOIN one_category k ON k.id = i.category_id
    WHERE o.created_at IS NOT NULL GROUP BY ALL
)
SELECT m.*, earlier.net AS previous_net
FROM months m
LEFT JOIN months earlier
    ON earlier.category IS NOT DISTINCT FROM m.category AND earlier.month = m.month - INTERVAL 1 MONTH
