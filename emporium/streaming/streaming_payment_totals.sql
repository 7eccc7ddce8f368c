-- Per order: distinct payments by (order_id, payment_sequential), amount paid, last sequence.
SELECT order_id, count(*) AS payments, CAST(sum(CAST(payment_value AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS paid,
       max(payment_sequential) AS last_sequential
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY pos) AS rk
                     FROM (SELECT *, row_number() OVER () AS pos FROM order_payments)) WHERE rk = 1)
GROUP BY 1
