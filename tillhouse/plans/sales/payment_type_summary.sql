WITH payments AS (
    SELECT coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment_type, payment_installments,
           order_id, if(isfinite(payment_value), payment_value::DOUBLE, NULL) AS paid
    FROM order_payments
)
SELECT payment_type, payment_installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
       count(*) - count(paid) AS unvalued, sum(paid) AS total_value, median(paid) AS median_value
FROM payments GROUP BY ALL
