WITH one_product AS (
    SELECT id, max(name) AS name, max(price) AS price, max(category_id) AS category_id,
           max(supplier_id) AS supplier_id
    FROM products WHERE id IS NOT NULL GROUP BY id
),
earners AS (
    SELECT p.supplier_id, sum(i.amount * p.price) AS money
    FROM order_items i JOIN one_product p ON p.id = i.product_id
    WHERE p.supplier_id IS NOT NULL GROUP BY ALL HAVING money > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(money) OVER best_first AS running,
           sum(money) OVER () AS overall
    FROM earners WINDOW best_first AS (ORDER BY money DESC, supplier_id)
)
SELECT supplier_id, place, money::DOUBLE AS revenue, money / overall AS share,
       running / overall AS cumulative_share,
       CASE WHEN running - money < overall * 0.80 THEN 'A'
            WHEN running - money < overall * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
