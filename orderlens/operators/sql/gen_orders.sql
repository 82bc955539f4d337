-- Synthetic orders cycling over customers, i mod 730 days before 2025-12-31.
WITH n AS (SELECT (SELECT count(DISTINCT id) FROM purchase_orders) AS o, (SELECT count(DISTINCT id) FROM customers) AS c)
SELECT i AS id, 1 + i % n.c AS customer_id, TIMESTAMP '2025-12-31 00:00:00' - to_days(CAST(i % 730 AS INTEGER)) AS created_at
FROM n, range(1, n.o + 1) r(i)
