-- Per order and column: the first row's value where the last row's differs.
WITH ranked AS (
    SELECT order_id, pos,
           customer_id, order_status,
           strftime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
           strftime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS order_approved_at,
           strftime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_carrier_date,
           strftime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_customer_date,
           strftime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS order_estimated_delivery_date
    FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders)
),
cells AS (
    FROM ranked UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date))
),
ends AS (
    SELECT order_id, column_name,
           first(cell ORDER BY pos) AS stored_value, last(cell ORDER BY pos) AS latest_value
    FROM cells GROUP BY order_id, column_name
)
SELECT * FROM ends WHERE stored_value IS DISTINCT FROM latest_value
