-- Each order line with its status and the first quarantine rule it breaks.
WITH items AS (
    SELECT *, row_number() OVER () AS pos FROM order_items
), firsts AS (
    SELECT *, min(pos) OVER (PARTITION BY order_id, order_item_id, product_id, seller_id,
                                          shipping_limit_date, price, freight_value) AS first_pos
    FROM items
), classified AS (
    SELECT order_id, order_item_id,
           CASE WHEN order_item_id IS NULL THEN 'null_line'
                WHEN product_id IS NULL THEN 'null_product'
                WHEN seller_id IS NULL THEN 'null_seller'
                WHEN price IS NULL THEN 'null_price'
                WHEN price < 0 THEN 'negative_price'
                WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) THEN 'orphan'
                WHEN pos <> first_pos THEN 'repeat' END AS reason
    FROM firsts
)
SELECT order_id, order_item_id, CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantined' END AS status, reason
FROM classified
