-- Per latest order: item rows, item value, freight, paid, payment rows.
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
pays AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments,
           CAST(payment_value AS DECIMAL(20,2)) AS payment_value
    FROM (SELECT DISTINCT * FROM order_payments)
)
SELECT o.order_id, o.order_status,
       CAST(coalesce(i.n, 0) AS BIGINT) AS items,
       CAST(coalesce(i.v, 0) AS DECIMAL(20,2)) AS item_value,
       CAST(coalesce(i.f, 0) AS DECIMAL(20,2)) AS freight,
       CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid,
       CAST(coalesce(p.n, 0) AS BIGINT) AS payments
FROM latest o
LEFT JOIN (SELECT order_id, count(*) n, sum(price) v, sum(freight_value) f FROM items GROUP BY 1) i ON o.order_id = i.order_id
LEFT JOIN (SELECT order_id, count(*) n, sum(payment_value) paid FROM pays GROUP BY 1) p ON o.order_id = p.order_id
