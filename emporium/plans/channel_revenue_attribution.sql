-- Delivered orders and revenue per purchase month and channel of the buyer's last visit before.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1 AND order_status = 'delivered'
),
buyers AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers),
visits AS (
    SELECT o.order_id, v.channel,
           row_number() OVER (PARTITION BY o.order_id
                              ORDER BY v.visit_started_at DESC, v.visit_id DESC) AS rk
    FROM latest o JOIN buyers b USING (customer_id)
    JOIN site_visits v ON v.customer_unique_id = b.customer_unique_id
     AND v.visit_started_at <= o.order_purchase_timestamp
     AND v.visit_started_at >= o.order_purchase_timestamp - INTERVAL 168 HOUR
),
revenue AS (
    SELECT order_id, sum(CAST(price AS DECIMAL(20,2))) AS revenue
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
)
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       CASE WHEN v.order_id IS NULL THEN 'none' ELSE coalesce(lower(trim(v.channel)), 'unknown') END AS channel,
       count(*) AS orders,
       CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(20,2)) AS revenue
FROM latest o
LEFT JOIN (SELECT * FROM visits WHERE rk = 1) v ON v.order_id = o.order_id
LEFT JOIN revenue r ON r.order_id = o.order_id
GROUP BY 1, 2
