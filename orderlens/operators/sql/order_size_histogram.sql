-- Number of orders having each count of distinct lines, zero included.
WITH po AS (SELECT DISTINCT id, customer_id, created_at FROM purchase_orders),
n AS (SELECT o.id, count(DISTINCT i.id) AS n_lines FROM (SELECT DISTINCT id FROM po) o
      LEFT JOIN order_items i ON i.order_id = o.id GROUP BY o.id)
SELECT CAST(n_lines AS BIGINT) AS n_lines, count(*) AS n_orders FROM n GROUP BY 1
