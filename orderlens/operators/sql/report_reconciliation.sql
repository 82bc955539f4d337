-- Invoices of all orders and the city report account for the same orders and revenue.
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
, inv AS (SELECT count(DISTINCT order_id) AS n, CAST(sum(line_total) AS DECIMAL(38,2)) AS amt FROM sl),
rep AS (SELECT sum(number_of_orders) AS n, CAST(sum(total_amount_usd) AS DECIMAL(38,2)) AS amt
        FROM (SELECT customer_city, count(DISTINCT order_id) AS number_of_orders, sum(line_total) AS total_amount_usd
              FROM sl GROUP BY customer_city))
SELECT CAST(inv.n AS BIGINT) AS invoice_orders, inv.amt AS invoice_total, CAST(rep.n AS BIGINT) AS report_orders,
       rep.amt AS report_total, inv.n = rep.n AND inv.amt = rep.amt AS "match"
FROM inv, rep
