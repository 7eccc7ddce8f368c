-- Per customer state and estimated month: delivered, late share, days.
WITH latest AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1
),
cust AS (SELECT DISTINCT * FROM customers),
times AS (
    SELECT order_id, order_status, customer_id, order_estimated_delivery_date, order_delivered_customer_date,
           order_purchase_timestamp,
           CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS total_days,
           CASE WHEN order_delivered_customer_date IS NULL THEN NULL
                ELSE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) END AS late
    FROM latest
)
SELECT c.customer_state, CAST(date_trunc('month', t.order_estimated_delivery_date) AS DATE) AS month,
       count(*) AS delivered, count(*) FILTER (WHERE late) AS late_orders,
       count(*) FILTER (WHERE late) / count(*) AS late_share,
       avg(CAST(total_days AS DOUBLE)) AS avg_total_days, max(total_days) AS max_total_days
FROM times t LEFT JOIN cust c ON t.customer_id = c.customer_id
WHERE total_days IS NOT NULL
GROUP BY 1, 2
