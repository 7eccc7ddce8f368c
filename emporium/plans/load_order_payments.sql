-- Rows a keyed load of order_payments stores into an empty table: the first row per
-- non-null key in file order, and every row with a null key part.
WITH typed AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments, CAST(payment_value AS FLOAT) AS payment_value, row_number() OVER () AS pos FROM order_payments
)
SELECT * EXCLUDE (pos, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS rk FROM typed)
WHERE rk = 1 OR order_id IS NULL
