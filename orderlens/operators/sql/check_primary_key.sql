-- Ids stored on more than one row.
SELECT 'customers' AS table_name, 'primary_key' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n_rows FROM customers GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'products', 'primary_key', CAST(id AS VARCHAR), count(*) FROM products GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'purchase_orders', 'primary_key', CAST(id AS VARCHAR), count(*) FROM purchase_orders GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'order_items', 'primary_key', CAST(id AS VARCHAR), count(*) FROM order_items GROUP BY id HAVING count(*) > 1
