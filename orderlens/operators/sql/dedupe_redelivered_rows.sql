-- One row per distinct line id.
SELECT DISTINCT id, order_id, product_id, quantity FROM order_items
