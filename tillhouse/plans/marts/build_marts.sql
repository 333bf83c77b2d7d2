WITH by_category AS (
    SELECT sum(i.amount) + sum(if(i.coupon_id IS NULL, 0, i.amount * c.discount_percent // 100)) AS control
    FROM order_items i
    JOIN products p ON p.id = i.product_id
    JOIN product_categories k ON k.id = p.category_id
    LEFT JOIN coupons c ON c.id = i.coupon_id
    GROUP BY k.name
),
by_line AS (
    SELECT i.id, o.created_at, i.amount AS control FROM order_items i JOIN customer_orders o ON o.id = i.order_id
),
by_supplier AS (
    SELECT sum(i.amount * p.price) AS control
    FROM order_items i
    JOIN customer_orders o ON o.id = i.order_id
    JOIN products p ON p.id = i.product_id
    JOIN suppliers s ON s.id = p.supplier_id
    GROUP BY s.id, s.name
),
by_day AS (SELECT count(id) AS control FROM by_line GROUP BY day(created_at)),
by_daypart AS (
    SELECT count(nullif(login_successful, false)) AS control
    FROM login_attempts GROUP BY day(attempted_at), hour(attempted_at) // 6
)
SELECT 'product_order_summary' AS mart, count(*) AS row_count, coalesce(sum(control), 0)::DOUBLE AS control_total
FROM by_category
UNION ALL SELECT 'order_dimension', count(*), coalesce(sum(control), 0)::DOUBLE FROM by_line
UNION ALL SELECT 'dim_supplier', count(*), coalesce(sum(control), 0)::DOUBLE FROM by_supplier
UNION ALL SELECT 'monthly_product_sales', count(*), coalesce(sum(control), 0)::DOUBLE FROM by_day
UNION ALL SELECT 'login_attempts_summary', count(*), coalesce(sum(control), 0)::DOUBLE FROM by_daypart
