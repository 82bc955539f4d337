-- Monthly cohorts of customers by first priced order, and how many are active in each later month.
WITH li AS (SELECT DISTINCT id, order_id, product_id, quantity FROM order_items),
po AS (SELECT DISTINCT id, customer_id, created_at FROM purchase_orders),
cj AS (
    SELECT c.*, CASE WHEN json_valid(c.details)
                      AND json_type(CASE WHEN json_valid(c.details) THEN c.details ELSE 'null' END) = 'OBJECT'
                     THEN c.details END AS obj
    FROM customers c),
cp AS (
    SELECT cj.id AS customer_id, cj.first_name, cj.last_name, cj.email,
           (SELECT last(j.value ->> '$' ORDER BY j.id) FROM json_each(coalesce(cj.obj, '{}')) j WHERE j.key = 'city') AS customer_city,
           (SELECT last(j.value ->> '$' ORDER BY j.id) FROM json_each(coalesce(cj.obj, '{}')) j WHERE j.key = 'country') AS customer_country
    FROM cj),
sl AS (
    SELECT li.id AS line_id, li.order_id, po.customer_id, li.product_id, po.created_at,
           cp.customer_city, cp.customer_country, p.name AS product_name, p.category AS product_category,
           li.quantity, p.price AS unit_price, CAST(li.quantity * p.price AS DECIMAL(21,2)) AS line_total
    FROM li JOIN products p ON p.id = li.product_id
            JOIN po ON po.id = li.order_id
            JOIN cp ON cp.customer_id = po.customer_id)
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month
             FROM sl WHERE created_at IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month, a.month, CAST(datediff('month', f.cohort_month, a.month) AS INTEGER) AS months_since_first,
       s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention
FROM active a JOIN first f USING (customer_id) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, a.month, s.cohort_size
