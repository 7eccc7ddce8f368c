-- Pairs of distinct products found together in at least three orders.
WITH b AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), s AS (
    SELECT product_id, count(*) AS support FROM b GROUP BY 1
)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders,
       any_value(sa.support) AS support_a, any_value(sb.support) AS support_b
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN s sa ON sa.product_id = x.product_id JOIN s sb ON sb.product_id = y.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
