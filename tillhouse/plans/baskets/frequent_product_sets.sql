WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
occurrences (order_id, ids) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT o.order_id, list_append(o.ids, m.product_id)
    FROM occurrences o JOIN members m ON m.order_id = o.order_id AND m.product_id > o.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY o.ids, m.product_id) >= 30
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets
FROM occurrences WHERE len(ids) > 1 GROUP BY ids
