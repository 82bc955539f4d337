-- Order lines with over 20 times the median quantity of their product.
WITH li AS (
    SELECT DISTINCT i.id, i.order_id, i.product_id, i.quantity, p.price
    FROM order_items i JOIN products p ON p.id = i.product_id WHERE i.quantity >= 1),
usual AS (SELECT product_id, CAST(median(quantity) AS DOUBLE) AS usual_quantity FROM li GROUP BY product_id)
SELECT li.id AS line_id, li.order_id, li.product_id, li.quantity, usual.usual_quantity, CAST(li.quantity * li.price AS DECIMAL(21,2)) AS line_total
FROM li JOIN usual USING (product_id) WHERE li.quantity > 20 * usual.usual_quantity
