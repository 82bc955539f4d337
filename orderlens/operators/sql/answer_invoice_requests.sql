-- Invoice rows for every logged invoice request, with that request's search term.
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
, r AS (SELECT request_id, order_id, search_term FROM api_requests WHERE endpoint = 'invoice' AND order_id IS NOT NULL),
kept AS (
    SELECT r.request_id, sl.*, cp.first_name || ' ' || cp.last_name AS customer_name, cp.email AS customer_email
    FROM r JOIN sl ON sl.order_id = r.order_id JOIN cp ON cp.customer_id = sl.customer_id
    WHERE r.search_term IS NULL OR regexp_full_match(r.search_term, '\s*')
       OR sl.product_name ILIKE regexp_replace('%' || r.search_term || '%', '(\\[%_\\])|\\(.)', '\1\2', 'gs') ESCAPE '\'
       OR sl.product_category ILIKE regexp_replace('%' || r.search_term || '%', '(\\[%_\\])|\\(.)', '\1\2', 'gs') ESCAPE '\')
SELECT request_id, order_id, created_at, customer_name, customer_email, customer_city, customer_country,
       product_name, product_category, quantity, unit_price, line_total,
       CAST(sum(line_total) OVER (PARTITION BY request_id) AS DECIMAL(31,2)) AS order_total
FROM kept
