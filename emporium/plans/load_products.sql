-- Rows a keyed load of products stores into an empty table: the first row per
-- non-null key in file order, and every row with a null key part.
WITH typed AS (
    SELECT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, CAST(product_weight_g AS FLOAT) AS product_weight_g, CAST(product_length_cm AS FLOAT) AS product_length_cm, CAST(product_height_cm AS FLOAT) AS product_height_cm, CAST(product_width_cm AS FLOAT) AS product_width_cm, row_number() OVER () AS pos FROM products
)
SELECT * EXCLUDE (pos, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY pos) AS rk FROM typed)
WHERE rk = 1 OR product_id IS NULL
