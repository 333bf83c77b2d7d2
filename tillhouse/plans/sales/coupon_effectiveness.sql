WITH one_product AS (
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
SELECT coupon_id, discount_percent, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(gross)::DOUBLE AS gross, sum(discount)::DOUBLE AS discount, avg(amount) AS mean_units,
       avg(amount) / nullif((SELECT avg(amount) FROM order_items WHERE coupon_id IS NULL), 0) AS units_lift
FROM priced GROUP BY coupon_id, discount_percent
