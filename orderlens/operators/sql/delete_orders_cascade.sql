-- Requested orders that exist, and every line of those orders.
WITH gone AS (SELECT DISTINCT o.id FROM purchase_orders o
              JOIN deletion_requests d ON d.target = 'order' AND d.order_id = o.id)
SELECT 'purchase_orders' AS table_name, id FROM gone
UNION ALL
SELECT DISTINCT 'order_items', i.id FROM order_items i JOIN gone ON gone.id = i.order_id
