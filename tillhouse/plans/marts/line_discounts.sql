SELECT i.id AS order_item_id, i.order_id, i.amount, i.coupon_id, c.discount_percent,
       if(i.coupon_id IS NULL, 0, i.amount * c.discount_percent // 100) AS discount_units
FROM order_items i LEFT JOIN coupons c ON c.id = i.coupon_id
