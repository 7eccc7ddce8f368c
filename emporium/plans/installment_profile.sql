-- Instalment counts by payment type and value band.
WITH pays AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments,
           CAST(payment_value AS DECIMAL(20,2)) AS payment_value
    FROM (SELECT DISTINCT * FROM order_payments)
)
SELECT payment_type,
       CASE WHEN payment_value >= 1000 THEN '1000+' WHEN payment_value >= 500 THEN '500-1000'
            WHEN payment_value >= 200 THEN '200-500' WHEN payment_value >= 100 THEN '100-200'
            WHEN payment_value >= 50 THEN '50-100' ELSE '<50' END AS value_band,
       count(*) AS payments, avg(CAST(payment_installments AS DOUBLE)) AS avg_installments,
       max(payment_installments) AS max_installments,
       count(*) FILTER (WHERE payment_installments = 0) AS zero_installments,
       avg(CASE WHEN payment_installments > 6 THEN 1.0 ELSE 0.0 END) AS share_over_6
FROM pays GROUP BY 1, 2
