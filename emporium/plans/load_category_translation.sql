-- Rows a keyed load of category_translation stores into an empty table: the first row per
-- non-null key in file order, and every row with a null key part.
WITH typed AS (
    SELECT *, row_number() OVER () AS pos FROM category_translation
)
SELECT * EXCLUDE (pos, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_category_name ORDER BY pos) AS rk FROM typed)
WHERE rk = 1 OR product_category_name IS NULL
