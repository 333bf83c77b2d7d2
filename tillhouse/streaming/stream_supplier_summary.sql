SELECT p.supplier_id, s.name AS supplier_name, count(DISTINCT i.product_id) AS total_products_sold,
       sum(i.amount * p.price)::DOUBLE AS total_money_received
FROM order_items i
JOIN customer_orders o ON o.id = i.order_id
JOIN products p ON p.id = i.product_id
JOIN suppliers s ON s.id = p.supplier_id
GROUP BY ALL
