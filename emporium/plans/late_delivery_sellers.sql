-- Per seller with at least 20 delivered orders: late share and delay.
WITH latest AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1
),
items AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
           CAST(price AS DECIMAL(20,2)) AS price, CAST(freight_value AS DECIMAL(20,2)) AS freight_value
    FROM (SELECT DISTINCT * FROM order_items)
)
SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE late) AS late_orders,
       count(*) FILTER (WHERE late) / count(*) AS late_share,
       avg(CASE WHEN late THEN CAST(d AS DOUBLE) END) AS avg_delay_days
FROM (SELECT DISTINCT order_id, seller_id FROM items WHERE seller_id IS NOT NULL) s
JOIN (SELECT order_id, CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late,
             date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS d
      FROM latest WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL) o USING (order_id)
GROUP BY 1 HAVING count(*) >= 20
