-- The twenty smallest order ids of the stored orders table, ascending.
WITH heads AS (SELECT *, row_number() OVER () AS pos FROM shop_orders)
SELECT * EXCLUDE (pos, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS rk FROM heads)
WHERE rk = 1
ORDER BY order_id
LIMIT 20
