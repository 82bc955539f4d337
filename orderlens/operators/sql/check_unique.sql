-- Emails held by several customer ids and order/product pairs held by several line ids.
SELECT 'customers' AS table_name, 'unique:email' AS rule, email AS key, count(DISTINCT id) AS n_rows
FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'order_items', 'unique:order_id,product_id', CAST(order_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR), count(DISTINCT id)
FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id HAVING count(DISTINCT id) > 1
