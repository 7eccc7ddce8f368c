-- Per latest order: stage durations, days to delivery and lateness.
WITH latest AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1
)
SELECT order_id, order_status,
       date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 3600e6 AS approve_hours,
       date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 86400e6 AS carrier_days,
       date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date) / 86400e6 AS transit_days,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS total_days,
       CASE WHEN order_delivered_customer_date IS NULL THEN NULL
            ELSE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) END AS late
FROM latest
