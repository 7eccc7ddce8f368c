-- Fact rows whose status is exactly 'delivered'.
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
)
SELECT * FROM facts WHERE order_status = 'delivered'
