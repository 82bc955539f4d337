-- References to customers, orders or products that do not exist.
SELECT 'purchase_orders' AS table_name, 'foreign_key:customer_id' AS rule, CAST(customer_id AS VARCHAR) AS key, count(DISTINCT id) AS n_rows
FROM purchase_orders o WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'order_items', 'foreign_key:order_id', CAST(order_id AS VARCHAR), count(DISTINCT id)
FROM order_items i WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.id = i.order_id) GROUP BY order_id
UNION ALL
SELECT 'order_items', 'foreign_key:product_id', CAST(product_id AS VARCHAR), count(DISTINCT id)
FROM order_items i WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id) GROUP BY product_id
