-- Line count and exact total of each order over lines whose product exists.
WITH li AS (SELECT DISTINCT id, order_id, product_id, quantity FROM order_items),
po AS (SELECT DISTINCT id, customer_id, created_at FROM purchase_orders)
SELECT po.id AS order_id, po.customer_id, po.created_at, count(p.id) AS n_lines,
       CAST(sum(li.quantity * p.price) AS DECIMAL(31,2)) AS order_total
FROM po LEFT JOIN li ON li.order_id = po.id LEFT JOIN products p ON p.id = li.product_id
GROUP BY po.id, po.customer_id, po.created_at
