-- Orders that no order line refers to.
SELECT DISTINCT id, customer_id, created_at FROM purchase_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.id)
