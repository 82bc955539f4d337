-- Products on at least one percent of the distinct order lines, with their share.
WITH l AS (SELECT DISTINCT id, product_id FROM order_items WHERE product_id IS NOT NULL),
p AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id)
SELECT product_id, n / (SELECT sum(n) FROM p) AS approx_share FROM p WHERE n / (SELECT sum(n) FROM p) >= 0.01
