-- Every integrity rule over the four tables.
WITH cj AS (
    SELECT c.*, CASE WHEN json_valid(c.details)
                      AND json_type(CASE WHEN json_valid(c.details) THEN c.details ELSE 'null' END) = 'OBJECT'
                     THEN c.details END AS obj
    FROM customers c)
SELECT 'customers' AS table_name, 'not_null:' || col AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n_rows
FROM (SELECT id, unnest(list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN first_name IS NULL THEN 'first_name' END,
        CASE WHEN last_name IS NULL THEN 'last_name' END, CASE WHEN email IS NULL THEN 'email' END,
        CASE WHEN details IS NULL THEN 'details' END], lambda x: x IS NOT NULL)) AS col FROM customers) GROUP BY ALL
UNION ALL
SELECT 'products', 'not_null:' || col, CAST(id AS VARCHAR), count(*)
FROM (SELECT id, unnest(list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN name IS NULL THEN 'name' END,
        CASE WHEN category IS NULL THEN 'category' END, CASE WHEN price IS NULL THEN 'price' END], lambda x: x IS NOT NULL)) AS col
      FROM products) GROUP BY ALL
UNION ALL
SELECT 'purchase_orders', 'not_null:' || col, CAST(id AS VARCHAR), count(*)
FROM (SELECT id, unnest(list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END],
        lambda x: x IS NOT NULL)) AS col FROM purchase_orders) GROUP BY ALL
UNION ALL
SELECT 'order_items', 'not_null:' || col, CAST(id AS VARCHAR), count(*)
FROM (SELECT id, unnest(list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN order_id IS NULL THEN 'order_id' END,
        CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN quantity IS NULL THEN 'quantity' END],
        lambda x: x IS NOT NULL)) AS col FROM order_items) GROUP BY ALL
UNION ALL
SELECT 'customers' AS table_name, 'primary_key' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n_rows FROM customers GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'products', 'primary_key', CAST(id AS VARCHAR), count(*) FROM products GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'purchase_orders', 'primary_key', CAST(id AS VARCHAR), count(*) FROM purchase_orders GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'order_items', 'primary_key', CAST(id AS VARCHAR), count(*) FROM order_items GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'unique:email' AS rule, email AS key, count(DISTINCT id) AS n_rows
FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'order_items', 'unique:order_id,product_id', CAST(order_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR), count(DISTINCT id)
FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'products' AS table_name, 'check:price>=0' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n_rows FROM products WHERE price < 0 GROUP BY id
UNION ALL SELECT 'order_items', 'check:quantity>0', CAST(id AS VARCHAR), count(*) FROM order_items WHERE quantity < 1 GROUP BY id
UNION ALL
SELECT 'purchase_orders' AS table_name, 'foreign_key:customer_id' AS rule, CAST(customer_id AS VARCHAR) AS key, count(DISTINCT id) AS n_rows
FROM purchase_orders o WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'order_items', 'foreign_key:order_id', CAST(order_id AS VARCHAR), count(DISTINCT id)
FROM order_items i WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.id = i.order_id) GROUP BY order_id
UNION ALL
SELECT 'order_items', 'foreign_key:product_id', CAST(product_id AS VARCHAR), count(DISTINCT id)
FROM order_items i WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id) GROUP BY product_id
UNION ALL
SELECT 'customers' AS table_name, 'type:details' AS rule, CAST(cj.id AS VARCHAR) AS key, count(*) AS n_rows
FROM cj WHERE cj.details IS NOT NULL AND cj.obj IS NULL GROUP BY cj.id
