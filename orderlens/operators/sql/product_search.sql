-- Catalogue products whose name or category contains 'kitchen', by name.
SELECT id, name, category, price FROM products
WHERE name ILIKE '%kitchen%' ESCAPE '\' OR category ILIKE '%kitchen%' ESCAPE '\'
ORDER BY name
