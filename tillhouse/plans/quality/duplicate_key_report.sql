-- A value is wrapped in a list so that null counts as one.
WITH ids (table_name, id, row_count, versions, differing_columns) AS (
    SELECT 'customers', id, count(*), count(DISTINCT row(first_name, last_name, address, gender, zip_code)),
           concat_ws(',', if(count(DISTINCT [first_name]) > 1, 'first_name', NULL),
                          if(count(DISTINCT [last_name]) > 1, 'last_name', NULL),
                          if(count(DISTINCT [address]) > 1, 'address', NULL),
                          if(count(DISTINCT [gender]) > 1, 'gender', NULL),
                          if(count(DISTINCT [zip_code]) > 1, 'zip_code', NULL))
    FROM customers GROUP BY id
    UNION ALL
    SELECT 'customer_orders', id, count(*), count(DISTINCT row(customer_id, status, created_at)),
           concat_ws(',', if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
                          if(count(DISTINCT [status]) > 1, 'status', NULL),
                          if(count(DISTINCT [created_at]) > 1, 'created_at', NULL))
    FROM customer_orders GROUP BY id
    UNION ALL
    SELECT 'order_items', id, count(*), count(DISTINCT row(order_id, product_id, amount, coupon_id)),
           concat_ws(',', if(count(DISTINCT [order_id]) > 1, 'order_id', NULL),
                          if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
                          if(count(DISTINCT [amount]) > 1, 'amount', NULL),
                          if(count(DISTINCT [coupon_id]) > 1, 'coupon_id', NULL))
    FROM order_items GROUP BY id
    UNION ALL
    SELECT 'login_attempts', id, count(*), count(DISTINCT row(customer_id, login_successful, attempted_at)),
           concat_ws(',', if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
                          if(count(DISTINCT [login_successful]) > 1, 'login_successful', NULL),
                          if(count(DISTINCT [attempted_at]) > 1, 'attempted_at', NULL))
    FROM login_attempts GROUP BY id
    UNION ALL
    SELECT 'products', id, count(*), count(DISTINCT row(name, price, category_id, supplier_id)),
           concat_ws(',', if(count(DISTINCT [name]) > 1, 'name', NULL),
                          if(count(DISTINCT [price]) > 1, 'price', NULL),
                          if(count(DISTINCT [category_id]) > 1, 'category_id', NULL),
                          if(count(DISTINCT [supplier_id]) > 1, 'supplier_id', NULL))
    FROM products GROUP BY id
    UNION ALL
    SELECT 'product_categories', id, count(*), count(DISTINCT row(name)),
           concat_ws(',', if(count(DISTINCT [name]) > 1, 'name', NULL))
    FROM product_categories GROUP BY id
    UNION ALL
    SELECT 'suppliers', id, count(*), count(DISTINCT row(name)),
           concat_ws(',', if(count(DISTINCT [name]) > 1, 'name', NULL))
    FROM suppliers GROUP BY id
    UNION ALL
    SELECT 'coupons', id, count(*), count(DISTINCT row(discount_percent)),
           concat_ws(',', if(count(DISTINCT [discount_percent]) > 1, 'discount_percent', NULL))
    FROM coupons GROUP BY id
)
SELECT * FROM ids WHERE id IS NOT NULL AND row_count > 1
