-- Delivered revenue, freight, orders and items per customer state and month.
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
SELECT customer_state, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(DISTINCT o.order_id) AS orders, CAST(coalesce(sum(n), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(v), 0) AS DECIMAL(20,2)) AS revenue, CAST(coalesce(sum(f), 0) AS DECIMAL(20,2)) AS freight
FROM pord o LEFT JOIN (SELECT order_id, count(*) n, sum(price) v, sum(freight_value) f FROM items GROUP BY 1) i
ON o.order_id = i.order_id
WHERE order_status = 'delivered'
GROUP BY 1, 2
