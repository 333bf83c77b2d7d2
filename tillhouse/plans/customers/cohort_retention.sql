WITH active AS (
    SELECT customer_id, created_at,
           date_trunc('month', min(created_at) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM customer_orders WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, created_at::DATE)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM active JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
