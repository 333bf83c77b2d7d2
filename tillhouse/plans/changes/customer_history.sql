WITH loads AS (
    SELECT *, [first_name, last_name, address, gender, zip_code] AS details FROM customers WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, loaded_at ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST,
        address DESC NULLS LAST, gender DESC NULLS LAST, zip_code DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM loads QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY id ORDER BY loaded_at)
)
SELECT id, (row_number() OVER in_order)::INT AS version, first_name, last_name, address, gender, zip_code,
       loaded_at AS valid_from, lead(loaded_at) OVER in_order AS valid_to,
       lead(loaded_at) OVER in_order IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY id ORDER BY loaded_at)
