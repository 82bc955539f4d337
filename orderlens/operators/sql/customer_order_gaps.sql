-- Each order with the customer's previous order and whole seconds since it.
WITH po AS (SELECT DISTINCT id, customer_id, created_at FROM purchase_orders)
SELECT id AS order_id, customer_id, created_at,
       lag(id) OVER w AS previous_order_id,
       CAST(floor((epoch_us(created_at) - epoch_us(lag(created_at) OVER w)) / 1000000) AS BIGINT) AS gap_seconds
FROM po WHERE created_at IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, id)
