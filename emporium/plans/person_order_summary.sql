-- Per person: orders, delivered orders, delivered spend, first and last purchase.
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
),
cust AS (SELECT DISTINCT * FROM customers),
pord AS (SELECT l.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
    FROM latest l JOIN cust c ON l.customer_id = c.customer_id)
SELECT customer_unique_id, count(DISTINCT o.order_id) AS orders,
       count(DISTINCT CASE WHEN order_status = 'delivered' THEN o.order_id END) AS delivered_orders,
       CAST(coalesce(sum(CASE WHEN order_status = 'delivered' THEN v END), 0) AS DECIMAL(20,2)) AS spend,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM pord o LEFT JOIN (SELECT order_id, sum(price) v FROM items GROUP BY 1) i ON o.order_id = i.order_id
GROUP BY customer_unique_id
