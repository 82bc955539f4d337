-- Products on a co-purchase edge (pairs in at least ten orders) with the smallest product id of their component.
WITH RECURSIVE b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
pairs AS (SELECT a.product_id AS x, c.product_id AS y
          FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
          GROUP BY 1, 2 HAVING count(*) >= 10),
e AS (SELECT x AS src, y AS dst FROM pairs UNION SELECT y, x FROM pairs),
reach(node, label) AS (SELECT src, src FROM e
                       UNION
                       SELECT e.dst, reach.label FROM reach JOIN e ON e.src = reach.node)
SELECT node AS product_id, min(label) AS component_id FROM reach GROUP BY node
