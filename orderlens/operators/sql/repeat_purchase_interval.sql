-- Per product, the median seconds between a customer's repeat purchases of it.
WITH bought AS (
    SELECT DISTINCT li.product_id, po.id, po.customer_id, po.created_at
    FROM order_items li JOIN purchase_orders po ON po.id = li.order_id
    WHERE po.created_at IS NOT NULL AND li.product_id IN (SELECT id FROM products) AND po.customer_id IN (SELECT id FROM customers)),
waits AS (
    SELECT product_id, epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY customer_id, product_id ORDER BY created_at) AS us
    FROM bought)
SELECT product_id, count(*) AS n_intervals, median(us) / 1000000 AS median_seconds
FROM waits WHERE us IS NOT NULL GROUP BY product_id
