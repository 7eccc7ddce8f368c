-- Review score and poor share per seller of the reviewed order.
WITH 
s AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
SELECT seller_id, count(*) AS reviews, avg(CAST(review_score AS DOUBLE)) AS avg_score,
       avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM (SELECT DISTINCT * FROM order_reviews) r JOIN s USING (order_id)
GROUP BY 1
