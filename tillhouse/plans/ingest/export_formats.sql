WITH copies AS (SELECT unnest(['csv', 'json', 'avro', 'parquet', 'xlsx']) AS format, * FROM customers)
SELECT format, id,
       if(format IN ('csv', 'xlsx'), nullif(first_name, ''), first_name) AS first_name,
       if(format IN ('csv', 'xlsx'), nullif(last_name, ''), last_name) AS last_name,
       if(format IN ('csv', 'xlsx'), nullif(address, ''), address) AS address,
       if(format IN ('csv', 'xlsx'), nullif(gender, ''), gender) AS gender,
       if(format IN ('csv', 'xlsx'), nullif(zip_code, ''), zip_code) AS zip_code
FROM copies
