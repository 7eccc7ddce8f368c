-- Active and first-time sellers per purchase month.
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
r AS (SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
        FROM items i JOIN latest o ON i.order_id = o.order_id
        WHERE i.seller_id IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable'))
SELECT r.month, count(DISTINCT r.seller_id) AS active_sellers,
       count(DISTINCT CASE WHEN r.month = f.first_month THEN r.seller_id END) AS new_sellers,
       count(*) AS items
FROM r JOIN (SELECT seller_id, min(month) AS first_month FROM r GROUP BY 1) f USING (seller_id)
GROUP BY 1
