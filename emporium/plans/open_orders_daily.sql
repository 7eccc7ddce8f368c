-- Orders open at the end of each day, by stage, with the value of their items.
WITH latest AS (
    SELECT *, lower(trim(order_status)) AS status,
           CAST(order_purchase_timestamp AS DATE) AS placed, CAST(order_approved_at AS DATE) AS approved,
           CAST(order_delivered_carrier_date AS DATE) AS shipped,
           CAST(order_delivered_customer_date AS DATE) AS delivered
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
          FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1
),
item_values AS (
    SELECT order_id, sum(CAST(price AS DECIMAL(20,2))) AS value
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
),
days AS (
    SELECT CAST(unnest(generate_series((SELECT min(placed) FROM latest), DATE '2024-06-30', INTERVAL 1 DAY))
                AS DATE) AS day
)
SELECT day,
       CASE WHEN shipped <= day THEN 'shipped' WHEN approved <= day THEN 'approved' ELSE 'placed' END AS stage,
       count(*) AS orders, CAST(coalesce(sum(value), 0) AS DECIMAL(20,2)) AS value
FROM days JOIN latest ON placed <= day AND (delivered IS NULL OR delivered > day)
LEFT JOIN item_values USING (order_id)
WHERE status NOT IN ('canceled', 'unavailable') AND NOT (status = 'delivered' AND delivered IS NULL)
GROUP BY 1, 2
