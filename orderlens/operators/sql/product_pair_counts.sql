-- Product pairs bought together in at least ten distinct orders.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, c.product_id AS product_b, count(*) AS n_orders
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING count(*) >= 10
