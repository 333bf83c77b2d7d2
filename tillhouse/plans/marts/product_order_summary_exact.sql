WITH matches AS (
    SELECT k.name AS category, i.amount, if(i.coupon_id IS NULL, 0, i.amount * c.discount_percent) AS hundredths
    FROM order_items i
    JOIN products p ON p.id = i.product_id
    JOIN product_categories k ON k.id = p.category_id
    LEFT JOIN coupons c ON c.id = i.coupon_id
)
SELECT category, sum(amount)::BIGINT AS total_ordered, sum(hundredths) / 100 AS total_discount,
       (100 * sum(amount) + sum(hundredths)) / 100 AS total_amount
FROM matches GROUP BY category
