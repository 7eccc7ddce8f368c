-- Rows removed and left per table when buyers without an order since July 2022 are erased.
WITH persons AS (
    SELECT customer_unique_id FROM customers JOIN shop_orders USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id HAVING max(order_purchase_timestamp) < TIMESTAMP '2022-07-01'
),
gone AS (SELECT DISTINCT customer_id FROM customers WHERE customer_unique_id IN (FROM persons)),
gone_orders AS (SELECT DISTINCT order_id FROM shop_orders WHERE customer_id IN (FROM gone)),
flags AS (
    SELECT 'customers' AS table_name, customer_unique_id IN (FROM persons) AS erased FROM customers
    UNION ALL SELECT 'shop_orders', customer_id IN (FROM gone) FROM shop_orders
    UNION ALL SELECT 'order_items', order_id IN (FROM gone_orders) FROM order_items
    UNION ALL SELECT 'order_payments', order_id IN (FROM gone_orders) FROM order_payments
    UNION ALL SELECT 'order_reviews', order_id IN (FROM gone_orders) FROM order_reviews
    UNION ALL SELECT 'site_visits', customer_unique_id IN (FROM persons) FROM site_visits
)
SELECT table_name, count(*) FILTER (WHERE erased) AS rows_removed,
       count(*) FILTER (WHERE NOT coalesce(erased, false)) AS rows_left
FROM flags GROUP BY table_name
