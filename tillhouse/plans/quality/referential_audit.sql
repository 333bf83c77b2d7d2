WITH links (child_table, child_column) AS (
    VALUES ('order_items', 'order_id'),
           ('order_items', 'product_id'),
           ('order_items', 'coupon_id'),
           ('products', 'category_id'),
           ('products', 'supplier_id'),
           ('customer_orders', 'customer_id'),
           ('login_attempts', 'customer_id')
),
children (child_table, child_column, target, parents) AS (
    SELECT 'order_items', 'order_id', order_id,
           (SELECT count(*) FROM customer_orders p WHERE p.id = c.order_id) FROM order_items c
    UNION ALL
    SELECT 'order_items', 'product_id', product_id,
           (SELECT count(*) FROM products p WHERE p.id = c.product_id) FROM order_items c
    UNION ALL
    SELECT 'order_items', 'coupon_id', coupon_id,
           (SELECT count(*) FROM coupons p WHERE p.id = c.coupon_id) FROM order_items c
    UNION ALL
    SELECT 'products', 'category_id', category_id,
           (SELECT count(*) FROM product_categories p WHERE p.id = c.category_id) FROM products c
    UNION ALL
    SELECT 'products', 'supplier_id', supplier_id,
           (SELECT count(*) FROM suppliers p WHERE p.id = c.supplier_id) FROM products c
    UNION ALL
    SELECT 'customer_orders', 'customer_id', customer_id,
           (SELECT count(*) FROM customers p WHERE p.id = c.customer_id) FROM customer_orders c
    UNION ALL
    SELECT 'login_attempts', 'customer_id', customer_id,
           (SELECT count(*) FROM customers p WHERE p.id = c.customer_id) FROM login_attempts c
)
SELECT child_table, child_column, count(parents) AS child_rows, count(parents) - count(target) AS null_rows,
       count(target) FILTER (parents = 0) AS orphan_rows,
       count(DISTINCT target) FILTER (parents = 0) AS orphan_values,
       count(*) FILTER (parents > 1) AS ambiguous_rows
FROM links LEFT JOIN children USING (child_table, child_column)
GROUP BY ALL
