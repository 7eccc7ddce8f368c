-- The streamed keyed orders table equals one keyed load of the extract.
-- non-null key in file order, and every row with a null key part.
WITH typed AS (
    SELECT *, row_number() OVER () AS pos FROM shop_orders
)
SELECT * EXCLUDE (pos, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS rk FROM typed)
WHERE rk = 1 OR order_id IS NULL
