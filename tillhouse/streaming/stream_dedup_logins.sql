SELECT id, customer_id, login_successful, attempted_at, min(loaded_at) AS first_loaded_at
FROM login_attempts GROUP BY ALL
