SELECT i.order_id, o.customer_id, o.status, o.created_at, i.id AS order_item_id, i.product_id, i.amount,
       i.coupon_id, o.id IS NOT NULL AS matched
FROM order_items i
LEFT JOIN customer_orders o
    ON o.id = i.order_id AND o.loaded_at BETWEEN i.loaded_at - INTERVAL 7 DAY AND i.loaded_at + INTERVAL 7 DAY
