SELECT *, min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at
FROM customers WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY loaded_at DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
        address DESC NULLS LAST, gender DESC NULLS LAST, zip_code DESC NULLS LAST) = 1
