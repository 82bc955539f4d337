-- Negative prices and quantities below one.
SELECT 'products' AS table_name, 'check:price>=0' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n_rows FROM products WHERE price < 0 GROUP BY id
UNION ALL SELECT 'order_items', 'check:quantity>0', CAST(id AS VARCHAR), count(*) FROM order_items WHERE quantity < 1 GROUP BY id
