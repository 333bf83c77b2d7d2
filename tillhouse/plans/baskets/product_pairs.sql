WITH members AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
supports AS (SELECT product_id, count(*) AS n FROM members GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING baskets >= 3
)
SELECT pairs.*, baskets / a.n AS confidence_ab, baskets / b.n AS confidence_ba,
       baskets * (SELECT count(DISTINCT order_id) FROM members) / (a.n * b.n) AS lift
FROM pairs JOIN supports a ON a.product_id = product_a JOIN supports b ON b.product_id = product_b
