-- Customers merged into the lowest id with the same email, and the orders that each had.
WITH keyed AS (SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM customers),
kept AS (SELECT id AS customer_id, min(id) OVER (PARTITION BY email) AS kept_id FROM keyed WHERE email <> '')
SELECT customer_id, kept_id, (SELECT count(DISTINCT po.id) FROM purchase_orders po WHERE po.customer_id = kept.customer_id) AS n_orders
FROM kept WHERE customer_id <> kept_id
