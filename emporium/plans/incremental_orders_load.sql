-- Orders after adding the whole extract to a table holding the earlier
-- extract: stored rows win, so the result equals one load of the extract.
WITH heads AS (SELECT *, row_number() OVER () AS pos FROM shop_orders)
SELECT * EXCLUDE (pos, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS rk FROM heads)
WHERE rk = 1
