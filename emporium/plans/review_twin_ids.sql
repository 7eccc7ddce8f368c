-- Review ids given for several orders and whether one person placed them.
WITH latest AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1
),
cust AS (SELECT DISTINCT * FROM customers),
pord AS (SELECT l.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
    FROM latest l JOIN cust c ON l.customer_id = c.customer_id),
pairs AS (SELECT DISTINCT review_id, order_id FROM order_reviews),
twins AS (SELECT review_id, count(*) AS orders FROM pairs GROUP BY 1 HAVING count(*) >= 2)
SELECT t.review_id, t.orders, count(DISTINCT p.customer_unique_id) AS persons,
       CASE WHEN count(DISTINCT p.customer_unique_id) = 1 THEN true
            WHEN count(DISTINCT p.customer_unique_id) > 1 THEN false END AS same_person
FROM twins t JOIN pairs x USING (review_id) LEFT JOIN pord p ON x.order_id = p.order_id
GROUP BY t.review_id, t.orders
