-- Per purchase month and normalised status: orders per lifecycle stage.
WITH latest AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1
)
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       lower(trim(order_status)) AS status, count(*) AS orders, count(order_approved_at) AS approved,
       count(order_delivered_carrier_date) AS shipped, count(order_delivered_customer_date) AS delivered
FROM latest GROUP BY 1, 2
