WITH cells AS (
    SELECT 'customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'login_attempts' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM login_attempts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
frequencies AS (SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL),
declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text FROM information_schema.columns
    WHERE table_name IN ('customers', 'customer_orders', 'order_items', 'login_attempts', 'products')
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       (min(length(cell)) FILTER (is_text))::INT AS min_length,
       (max(length(cell)) FILTER (is_text))::INT AS max_length
FROM declared LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY ALL
