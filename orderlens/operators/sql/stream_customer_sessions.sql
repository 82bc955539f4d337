-- Buying sessions: a customer's distinct timed orders, split where the idle gap exceeds 30 minutes.
WITH o AS (SELECT DISTINCT id, customer_id, created_at FROM purchase_orders WHERE created_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                       OR epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_session
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY created_at, id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT customer_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_orders
FROM s GROUP BY customer_id, session_no
