-- Rows a keyed load of order_items stores into an empty table: the first row per
-- non-null key in file order, and every row with a null key part.
WITH typed AS (
    SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id, shipping_limit_date, CAST(price AS FLOAT) AS price, CAST(freight_value AS FLOAT) AS freight_value, row_number() OVER () AS pos FROM order_items
)
SELECT * EXCLUDE (pos, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY pos) AS rk FROM typed)
WHERE rk = 1 OR order_id IS NULL OR order_item_id IS NULL
