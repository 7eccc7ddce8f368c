-- Per purchase month and payment type: payments, orders, amount, share.
WITH latest AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1
),
pays AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments,
           CAST(payment_value AS DECIMAL(20,2)) AS payment_value
    FROM (SELECT DISTINCT * FROM order_payments)
)
SELECT month, payment_type, payments, orders, amount,
       CAST(amount AS DOUBLE) / NULLIF(CAST(sum(amount) OVER (PARTITION BY month) AS DOUBLE), 0) AS share
FROM (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, p.payment_type,
             count(*) AS payments, count(DISTINCT p.order_id) AS orders,
             CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS amount
      FROM pays p JOIN latest o ON p.order_id = o.order_id GROUP BY 1, 2)
