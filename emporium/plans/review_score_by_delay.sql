-- Review score distribution per bucket of delivery delay.
WITH latest AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1
),
times AS (
    SELECT order_id, order_status, customer_id, order_estimated_delivery_date, order_delivered_customer_date,
           order_purchase_timestamp,
           CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS total_days,
           CASE WHEN order_delivered_customer_date IS NULL THEN NULL
                ELSE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) END AS late
    FROM latest
)
SELECT bucket, count(*) AS reviews, avg(CAST(review_score AS DOUBLE)) AS avg_score,
       avg(CASE WHEN review_score = 1 THEN 1.0 ELSE 0.0 END) AS share_1,
       avg(CASE WHEN review_score = 2 THEN 1.0 ELSE 0.0 END) AS share_2,
       avg(CASE WHEN review_score = 3 THEN 1.0 ELSE 0.0 END) AS share_3,
       avg(CASE WHEN review_score = 4 THEN 1.0 ELSE 0.0 END) AS share_4,
       avg(CASE WHEN review_score = 5 THEN 1.0 ELSE 0.0 END) AS share_5
FROM (SELECT r.review_score,
             CASE WHEN d >= 31 THEN 'late_31_plus' WHEN d >= 8 THEN 'late_8_30' WHEN d >= 1 THEN 'late_1_7'
                  WHEN d >= -7 THEN 'on_time' ELSE 'early' END AS bucket
      FROM (SELECT DISTINCT * FROM order_reviews) r
      JOIN (SELECT order_id, date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS d
            FROM times WHERE total_days IS NOT NULL) t ON r.order_id = t.order_id)
GROUP BY 1
