WITH checked AS (
    SELECT id, order_id, product_id, amount, coupon_id, concat_ws(',',
        if(id IS NULL, 'null_id', NULL),
        if(count(id) OVER (PARTITION BY id) > 1, 'repeated_id', NULL),
        if(EXISTS (FROM customer_orders o WHERE o.id = i.order_id), NULL, 'unknown_order'),
        if(EXISTS (FROM products p WHERE p.id = i.product_id), NULL, 'unknown_product'),
        if(coupon_id IS NULL OR EXISTS (FROM coupons c WHERE c.id = i.coupon_id), NULL, 'unknown_coupon'),
        if(amount >= 1, NULL, 'bad_amount')) AS reasons
    FROM order_items i
)
SELECT * FROM checked WHERE reasons <> ''
