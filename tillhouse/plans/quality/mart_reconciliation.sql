WITH counted AS (
    SELECT coalesce(amount, 0) AS units,
           (SELECT count(*) FROM customer_orders o WHERE o.id = i.order_id) AS with_order,
           (SELECT count(*) FROM coupons c WHERE c.id = i.coupon_id) AS with_coupon,
           (SELECT count(*) FROM products p JOIN suppliers s ON s.id = p.supplier_id
            WHERE p.id = i.product_id) AS with_supplier,
           (SELECT count(*) FROM products p JOIN product_categories k ON k.id = p.category_id
            WHERE p.id = i.product_id) AS with_category
    FROM order_items i
),
matches AS (
    SELECT 'order_dimension' AS mart, units, with_order AS m FROM counted
    UNION ALL SELECT 'dim_supplier', units, with_order * with_supplier FROM counted
    UNION ALL SELECT 'product_order_summary', units, with_category * greatest(with_coupon, 1) FROM counted
),
marts (mart) AS (VALUES ('order_dimension'), ('dim_supplier'), ('product_order_summary'))
SELECT mart, count(m) AS source_lines, count(*) FILTER (m = 0) AS lost_lines,
       coalesce(sum(m - 1) FILTER (m > 0), 0)::BIGINT AS extra_lines,
       coalesce(sum(units), 0)::BIGINT AS source_units,
       coalesce(sum(units) FILTER (m = 0), 0)::BIGINT AS lost_units,
       coalesce(sum((m - 1) * units) FILTER (m > 0), 0)::BIGINT AS extra_units
FROM marts LEFT JOIN matches USING (mart)
GROUP BY mart
