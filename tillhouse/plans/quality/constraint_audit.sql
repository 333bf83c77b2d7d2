WITH rules (table_name, column_name, rule, violations, rows_checked) AS (
    SELECT 'customers', 'id', 'null_key', count(*) - count(id), count(*) FROM customers
    UNION ALL
    SELECT 'customers', 'id', 'repeated_key', count(id) - count(DISTINCT id), count(*) FROM customers
    UNION ALL
    SELECT 'customer_orders', 'id', 'null_key', count(*) - count(id), count(*) FROM customer_orders
    UNION ALL
    SELECT 'customer_orders', 'id', 'repeated_key', count(id) - count(DISTINCT id), count(*) FROM customer_orders
    UNION ALL
    SELECT 'coupons', 'id', 'null_key', count(*) - count(id), count(*) FROM coupons
    UNION ALL
    SELECT 'coupons', 'id', 'repeated_key', count(id) - count(DISTINCT id), count(*) FROM coupons
    UNION ALL
    SELECT 'login_attempts', 'id', 'null_key', count(*) - count(id), count(*) FROM login_attempts
    UNION ALL
    SELECT 'login_attempts', 'id', 'repeated_key', count(id) - count(DISTINCT id), count(*) FROM login_attempts
    UNION ALL
    SELECT 'customers', 'first_name', 'too_long', count(*) FILTER (length(first_name) > 100), count(*)
    FROM customers
    UNION ALL
    SELECT 'customers', 'last_name', 'too_long', count(*) FILTER (length(last_name) > 100), count(*)
    FROM customers
    UNION ALL
    SELECT 'customers', 'address', 'too_long', count(*) FILTER (length(address) > 20), count(*)
    FROM customers
    UNION ALL
    SELECT 'customers', 'gender', 'too_long', count(*) FILTER (length(gender) > 200), count(*)
    FROM customers
    UNION ALL
    SELECT 'customers', 'zip_code', 'too_long', count(*) FILTER (length(zip_code) > 200), count(*)
    FROM customers
    UNION ALL
    SELECT 'customer_orders', 'status', 'too_long', count(*) FILTER (length(status) > 255), count(*)
    FROM customer_orders
)
SELECT * FROM rules
