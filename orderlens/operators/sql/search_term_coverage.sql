-- Product search terms with their requests and the catalogue products that they find.
WITH terms AS (
    SELECT lower(search_term) AS search_term, count(*) AS n_requests FROM api_requests
    WHERE endpoint = 'invoice' AND NOT regexp_full_match(search_term, '\s*') GROUP BY 1),
patterns AS (SELECT *, regexp_replace('%' || search_term || '%', '(\\[%_\\])|\\(.)', '\1\2', 'gs') AS pattern FROM terms)
SELECT search_term, n_requests,
       (SELECT count(*) FROM products p WHERE p.name ILIKE pattern ESCAPE '\' OR p.category ILIKE pattern ESCAPE '\') AS n_products
FROM patterns
