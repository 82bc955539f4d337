-- Customer details that are not exactly one JSON object.
WITH cj AS (
    SELECT c.*, CASE WHEN json_valid(c.details)
                      AND json_type(CASE WHEN json_valid(c.details) THEN c.details ELSE 'null' END) = 'OBJECT'
                     THEN c.details END AS obj
    FROM customers c)
SELECT 'customers' AS table_name, 'type:details' AS rule, CAST(cj.id AS VARCHAR) AS key, count(*) AS n_rows
FROM cj WHERE cj.details IS NOT NULL AND cj.obj IS NULL GROUP BY cj.id
