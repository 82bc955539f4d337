-- Each city's revenue by month, and its change split by what its customers did.
WITH items AS (SELECT DISTINCT * FROM order_items),
objects AS (
  SELECT id, CASE WHEN json_valid(details) AND json_type(CASE WHEN json_valid(details) THEN details ELSE 'null' END) = 'OBJECT'
                  THEN details ELSE '{}' END AS details
  FROM customers
),
places AS (
  SELECT id, (SELECT last(j.value ->> '$' ORDER BY j.id) FROM json_each(objects.details) j WHERE j.key = 'city') AS city
  FROM objects
),
sales AS (
  SELECT o.id, o.customer_id, c.city,
         CAST(date_trunc('month', o.created_at) AS DATE) AS month, COALESCE(SUM(i.quantity * p.price), 0) AS amount
  FROM (SELECT DISTINCT * FROM purchase_orders) o
  JOIN places c ON c.id = o.customer_id
  JOIN items i ON i.order_id = o.id
  JOIN products p ON p.id = i.product_id
  WHERE o.created_at IS NOT NULL
  GROUP BY ALL
),
spent AS (SELECT customer_id, city, month, SUM(amount) AS amount FROM sales GROUP BY ALL),
started AS (SELECT customer_id, MIN(month) AS first_month FROM spent GROUP BY ALL),
pairs AS (
  SELECT COALESCE(n.customer_id, l.customer_id) AS customer_id,
         CASE WHEN n.customer_id IS NULL THEN l.city ELSE n.city END AS city,
         COALESCE(n.month, CAST(l.month + INTERVAL 1 MONTH AS DATE)) AS month, n.amount AS now, l.amount AS previous
  FROM spent n FULL JOIN spent l ON n.customer_id = l.customer_id AND n.month = l.month + INTERVAL 1 MONTH
)
SELECT city AS customer_city, month,
       CAST(COALESCE(SUM(now), 0) AS DECIMAL(32,2)) AS revenue,
       CAST(COALESCE(SUM(previous), 0) AS DECIMAL(32,2)) AS previous_revenue,
       CAST(COALESCE(SUM(now) FILTER (month = first_month), 0) AS DECIMAL(32,2)) AS from_new,
       CAST(COALESCE(SUM(now) FILTER (previous IS NULL AND month > first_month), 0) AS DECIMAL(32,2)) AS from_returned,
       CAST(COALESCE(SUM(now - previous), 0) AS DECIMAL(32,2)) AS from_kept,
       CAST(COALESCE(-SUM(previous) FILTER (now IS NULL), 0) AS DECIMAL(32,2)) AS from_lost
FROM pairs JOIN started USING (customer_id)
WHERE month <= (SELECT MAX(month) FROM spent)
GROUP BY ALL
