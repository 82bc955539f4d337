-- Synthetic products cycling the synthetic product name and category lists, one per distinct product id.
WITH n AS (SELECT count(DISTINCT id) AS p FROM products),
lists AS (SELECT
    ['Laptop', 'Smartphone', 'Tablet', 'Headphones', 'Mouse', 'Keyboard', 'Monitor', 'Printer', 'Scanner', 'Webcam',
     'Microphone', 'Speaker', 'Router', 'Switch', 'Cable', 'Adapter', 'Charger', 'Battery', 'Case', 'Stand'] AS names,
    ['Electronics', 'Computers', 'Mobile', 'Accessories', 'Audio', 'Networking', 'Storage', 'Gaming', 'Office',
     'Home'] AS categories)
SELECT i AS id, names[1 + i % 20] || ' ' || i AS name, categories[1 + i % 10] AS category,
       CAST(10 + i % 990 AS DECIMAL(10,2)) AS price
FROM n, lists, range(1, n.p + 1) r(i)
