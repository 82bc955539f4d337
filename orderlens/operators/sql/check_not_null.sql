-- Nulls in the required columns, per table, rule and id.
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
