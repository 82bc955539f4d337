-- Customers sharing an email once case and outer white space are ignored.
WITH e AS (SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normalized_email, id
           FROM customers WHERE email IS NOT NULL)
SELECT normalized_email, count(*) AS n_customers, list_sort(list(id)) AS customer_ids
FROM e GROUP BY normalized_email HAVING count(*) >= 2
