-- Every raw row the load would reject, with each reason that applies.
WITH cj AS (
    SELECT c.*, CASE WHEN json_valid(c.details)
                      AND json_type(CASE WHEN json_valid(c.details) THEN c.details ELSE 'null' END) = 'OBJECT'
                     THEN c.details END AS obj
    FROM customers c),
c1 AS (SELECT id, email,
              list_filter([CASE WHEN email IS NULL THEN 'email_null' END,
                           CASE WHEN details IS NULL THEN 'details_null' END,
                           CASE WHEN details IS NOT NULL AND obj IS NULL THEN 'details_invalid' END],
                          lambda x: x IS NOT NULL) AS r
       FROM cj),
ck AS (SELECT email, min(id) AS keeper FROM c1 WHERE len(r) = 0 GROUP BY email),
c2 AS (SELECT c1.id, CASE WHEN ck.keeper IS NOT NULL AND c1.id > ck.keeper THEN list_append(c1.r, 'email_repeated')
                          ELSE c1.r END AS r
       FROM c1 LEFT JOIN ck ON ck.email = c1.email),
p1 AS (SELECT id, list_filter([CASE WHEN price IS NULL THEN 'price_null' END,
                               CASE WHEN price < 0 THEN 'price_negative' END], lambda x: x IS NOT NULL) AS r
       FROM products),
o1 AS (SELECT o.id, CASE WHEN kc.id IS NULL THEN ['customer_missing'] ELSE CAST([] AS VARCHAR[]) END AS r
       FROM (SELECT DISTINCT id, customer_id FROM purchase_orders) o
       LEFT JOIN (SELECT id FROM c2 WHERE len(r) = 0) kc ON kc.id = o.customer_id),
l0 AS (SELECT DISTINCT id, order_id, product_id, quantity FROM order_items),
l1 AS (SELECT l0.id, l0.order_id, l0.product_id,
              list_filter([CASE WHEN l0.quantity IS NULL THEN 'quantity_null' END,
                           CASE WHEN l0.quantity < 1 THEN 'quantity_below_1' END,
                           CASE WHEN l0.product_id IS NULL THEN 'product_null' END,
                           CASE WHEN l0.product_id IS NOT NULL AND kp.id IS NULL THEN 'product_missing' END,
                           CASE WHEN ko.id IS NULL THEN 'order_missing' END], lambda x: x IS NOT NULL) AS r
       FROM l0
       LEFT JOIN (SELECT id FROM p1 WHERE len(r) = 0) kp ON kp.id = l0.product_id
       LEFT JOIN (SELECT id FROM o1 WHERE len(r) = 0) ko ON ko.id = l0.order_id),
lk AS (SELECT order_id, product_id, min(id) AS keeper FROM l1 WHERE len(r) = 0 GROUP BY order_id, product_id),
l2 AS (SELECT l1.id, CASE WHEN lk.keeper IS NOT NULL AND l1.id > lk.keeper THEN list_append(l1.r, 'pair_repeated')
                          ELSE l1.r END AS r
       FROM l1 LEFT JOIN lk ON lk.order_id = l1.order_id AND lk.product_id = l1.product_id)
SELECT 'customers' AS table_name, id, unnest(r) AS reason FROM c2
UNION ALL SELECT 'products', id, unnest(r) FROM p1
UNION ALL SELECT 'purchase_orders', id, unnest(r) FROM o1
UNION ALL SELECT 'order_items', id, unnest(r) FROM l2
