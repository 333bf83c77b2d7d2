WITH tidy AS (
    SELECT DISTINCT id,
           nullif(trim(regexp_replace(lower(first_name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS first_name,
           nullif(trim(regexp_replace(lower(last_name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS last_name,
           nullif(trim(regexp_replace(lower(address), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS address,
           nullif(trim(regexp_replace(lower(zip_code), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS zip_code
    FROM customers WHERE id IS NOT NULL
),
named AS (SELECT DISTINCT id, zip_code, first_name || ' ' || last_name AS name FROM tidy),
-- DuckDB's levenshtein counts bytes, so one edit is spelled out over code points.
matches AS (
    SELECT a.id AS id_a, b.id AS id_b, (a.name <> b.name)::INT AS distance
    FROM named a JOIN named b ON a.zip_code = b.zip_code AND a.id < b.id
    WHERE abs(length(a.name) - length(b.name)) <= 1 AND list_bool_or([
        left(a.name, n) = left(b.name, n) AND (
            substr(a.name, n + 2) IN (substr(b.name, n + 1), substr(b.name, n + 2))
            OR substr(a.name, n + 1) = substr(b.name, n + 2))
        FOR n IN range(length(a.name) + 1)])
)
SELECT id_a, id_b, min(distance) AS distance FROM matches GROUP BY ALL
