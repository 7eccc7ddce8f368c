-- Persons per first-purchase month and months since.
WITH latest AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1
),
cust AS (SELECT DISTINCT * FROM customers),
pord AS (SELECT l.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
    FROM latest l JOIN cust c ON l.customer_id = c.customer_id)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since,
       count(DISTINCT m.customer_unique_id) AS persons
FROM (SELECT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM pord) m
JOIN (SELECT customer_unique_id, min(CAST(date_trunc('month', order_purchase_timestamp) AS DATE)) AS cohort_month FROM pord GROUP BY 1) f
USING (customer_unique_id) GROUP BY 1, 2
