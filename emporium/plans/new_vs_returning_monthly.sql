-- Per purchase month: orders from first-time and returning buyers.
WITH latest AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1
),
cust AS (SELECT DISTINCT * FROM customers),
pord AS (SELECT l.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
    FROM latest l JOIN cust c ON l.customer_id = c.customer_id)
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(*) FILTER (WHERE rn = 1) AS new_orders,
       count(*) FILTER (WHERE rn > 1) AS returning_orders,
       count(DISTINCT CASE WHEN rn > 1 THEN customer_unique_id END) AS returning_persons
FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS rn FROM pord)
GROUP BY 1
