WITH RECURSIVE tidy AS (
    SELECT DISTINCT id,
           nullif(trim(regexp_replace(lower(first_name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS first_name,
           nullif(trim(regexp_replace(lower(last_name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS last_name,
           nullif(trim(regexp_replace(lower(address), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS address,
           nullif(trim(regexp_replace(lower(zip_code), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS zip_code
    FROM customers WHERE id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.id, b.id AS other FROM tidy a JOIN tidy b ON a.zip_code = b.zip_code
    WHERE a.address = b.address OR (a.first_name = b.first_name AND a.last_name = b.last_name)
),
reached (id, other) AS (
    SELECT id, id FROM tidy
    UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id AS customer_id, min(other) AS household_id, count(*) AS household_size FROM reached GROUP BY id
