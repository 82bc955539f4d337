-- Per customer city: orders, mean and largest priced-line count and amount per order.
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
, per_order AS (SELECT order_id, customer_city, count(*) AS n_lines, CAST(sum(line_total) AS DECIMAL(31,2)) AS amount
                FROM sl GROUP BY order_id, customer_city)
SELECT customer_city, count(*) AS n_orders, CAST(avg(n_lines) AS DOUBLE) AS avg_lines, CAST(max(n_lines) AS BIGINT) AS max_lines,
       CAST(avg(amount) AS DOUBLE) AS avg_amount, max(amount) AS max_amount
FROM per_order GROUP BY customer_city
