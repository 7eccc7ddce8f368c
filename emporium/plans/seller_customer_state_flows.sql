-- Delivered revenue from each seller state to each customer state.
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
cust AS (SELECT DISTINCT * FROM customers)
SELECT s.seller_state, c.customer_state, count(*) AS items,
       CAST(coalesce(sum(i.price), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS freight, count(DISTINCT i.order_id) AS orders
FROM items i JOIN latest o ON i.order_id = o.order_id AND o.order_status = 'delivered'
LEFT JOIN cust c ON o.customer_id = c.customer_id
LEFT JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY 1, 2
