WITH numbered AS (
    SELECT order_id, if(payment_sequential >= 1, payment_sequential, NULL) AS number
    FROM order_payments WHERE order_id IS NOT NULL
)
SELECT order_id, count(*) AS payments, count(*) - count(number) AS bad_numbers,
       count(number) - count(DISTINCT number) AS repeated_numbers,
       coalesce(max(number), 0) - count(DISTINCT number) AS missing_numbers
FROM numbered GROUP BY order_id
HAVING list(coalesce(number, 0) ORDER BY number) <> generate_series(1, count(*))
