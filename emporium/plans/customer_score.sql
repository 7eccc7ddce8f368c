-- Customer totals with the recency bonus (as of 2024-07-01) and exact score.
WITH facts AS (
    WITH items AS (
        SELECT *, row_number() OVER () AS pos FROM order_items
    ), stored_items AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY pos) AS rk
            FROM items)
        WHERE rk = 1 OR order_id IS NULL OR order_item_id IS NULL
    ), heads AS (
        SELECT *, row_number() OVER () AS pos FROM shop_orders
    ), stored_orders AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS rk FROM heads)
        WHERE rk = 1
    )
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
           CAST(CAST(i.price AS FLOAT) AS DECIMAL(10,2)) AS price, o.order_status,
           CAST(o.order_delivered_customer_date AS DATE) AS order_delivered_customer_date
    FROM stored_items i LEFT JOIN stored_orders o ON i.order_id = o.order_id
), totals AS (
    SELECT customer_id, CAST(SUM(price) AS DECIMAL(20,2)) AS total_spent,
           COUNT(DISTINCT order_id) AS total_orders,
           MAX(order_delivered_customer_date) AS last_order_date
    FROM facts WHERE order_status = 'delivered'
    GROUP BY customer_id
), bonus AS (
    SELECT *, CAST(CASE
        WHEN last_order_date >= DATE '2024-07-01' - INTERVAL 30 DAY THEN 20
        WHEN last_order_date >= DATE '2024-07-01' - INTERVAL 90 DAY THEN 10
        WHEN last_order_date >= DATE '2024-07-01' - INTERVAL 180 DAY THEN 5
        ELSE 0 END AS INTEGER) AS bonus
    FROM totals
)
SELECT *, CAST(0.4 * total_spent + 0.4 * total_orders + bonus AS DECIMAL(26,3)) AS score
FROM bonus
