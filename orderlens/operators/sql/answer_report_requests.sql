-- City report rows, with positions, for every logged report request.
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
, rep AS (SELECT customer_city, count(DISTINCT order_id) AS number_of_orders,
                 CAST(sum(line_total) AS DECIMAL(32,2)) AS total_amount_usd
          FROM sl GROUP BY customer_city),
r AS (SELECT request_id, city_filter, coalesce(lower(sort_direction) = 'asc', false) AS asc_sort
      FROM api_requests WHERE endpoint = 'orders_distribution'),
m AS (SELECT r.request_id, r.asc_sort, rep.*
      FROM r JOIN rep ON r.city_filter IS NULL OR regexp_full_match(r.city_filter, '\s*')
                      OR rep.customer_city ILIKE regexp_replace('%' || r.city_filter || '%', '(\\[%_\\])|\\(.)', '\1\2', 'gs') ESCAPE '\')
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id
            ORDER BY CASE WHEN asc_sort THEN number_of_orders END ASC NULLS LAST,
                     CASE WHEN NOT asc_sort THEN number_of_orders END DESC NULLS LAST,
                     customer_city ASC NULLS LAST) AS INTEGER) AS row_no,
       customer_city, number_of_orders, total_amount_usd
FROM m
