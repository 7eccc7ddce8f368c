-- Delivered revenue and units per English category and purchase month.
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
lookup AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_category_name ORDER BY pos) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM category_translation))
    WHERE rk = 1
), citems AS (
    SELECT i.*, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
           coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category
    FROM items i JOIN latest o ON i.order_id = o.order_id AND o.order_status = 'delivered'
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN lookup t ON p.product_category_name = t.product_category_name
)
SELECT category, month, count(*) AS units, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT order_id) AS orders
FROM citems GROUP BY 1, 2
