WITH loads AS (
    SELECT * FROM customers WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, loaded_at ORDER BY address DESC NULLS LAST, zip_code DESC NULLS LAST) = 1
),
periods AS (SELECT *, lead(loaded_at, 1, 'infinity') OVER (PARTITION BY id ORDER BY loaded_at) AS ends FROM loads)
SELECT o.id AS order_id, o.customer_id, o.created_at, c.address, c.zip_code, c.loaded_at AS known_since
FROM customer_orders o
LEFT JOIN periods c ON c.id = o.customer_id AND c.loaded_at <= o.created_at AND o.created_at < c.ends
