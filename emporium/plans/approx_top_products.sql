-- Products holding at least 0.1% of all item rows with a product id.
SELECT product_id, count(*) AS count
FROM order_items WHERE product_id IS NOT NULL
GROUP BY 1
HAVING count(*) >= 0.001 * (SELECT count(*) FROM order_items WHERE product_id IS NOT NULL)
