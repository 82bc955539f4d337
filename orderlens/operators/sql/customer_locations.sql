-- City, country, zip code and phone from each customer's details JSON, as text.
WITH cj AS (
    SELECT c.*, CASE WHEN json_valid(c.details)
                      AND json_type(CASE WHEN json_valid(c.details) THEN c.details ELSE 'null' END) = 'OBJECT'
                     THEN c.details END AS obj
    FROM customers c)
SELECT cj.id,
       (SELECT last(j.value ->> '$' ORDER BY j.id) FROM json_each(coalesce(cj.obj, '{}')) j WHERE j.key = 'city') AS city,
       (SELECT last(j.value ->> '$' ORDER BY j.id) FROM json_each(coalesce(cj.obj, '{}')) j WHERE j.key = 'country') AS country,
       (SELECT last(j.value ->> '$' ORDER BY j.id) FROM json_each(coalesce(cj.obj, '{}')) j WHERE j.key = 'zip_code') AS zip_code,
       (SELECT last(j.value ->> '$' ORDER BY j.id) FROM json_each(coalesce(cj.obj, '{}')) j WHERE j.key = 'phone') AS phone
FROM cj
