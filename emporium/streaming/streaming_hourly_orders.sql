-- Orders per purchase hour, each order counted once in the hour of its first row in file order.
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start, count(*) AS orders
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS rk
                     FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders)) WHERE rk = 1)
GROUP BY 1
