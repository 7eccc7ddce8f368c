-- Rows a keyed load of customers stores into an empty table: the first row per
-- non-null key in file order, and every row with a null key part.
WITH typed AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, row_number() OVER () AS pos FROM customers
)
SELECT * EXCLUDE (pos, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY pos) AS rk FROM typed)
WHERE rk = 1 OR customer_unique_id IS NULL
