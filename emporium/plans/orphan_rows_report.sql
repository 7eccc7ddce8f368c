-- Rows whose referenced key is absent, per relation.
WITH 
rel AS (
    SELECT 'order_items.order_id->shop_orders.order_id' AS relation, order_id AS k,
           order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) AS ok FROM order_items WHERE order_id IS NOT NULL
    UNION ALL SELECT 'order_payments.order_id->shop_orders.order_id', order_id,
           order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) FROM order_payments WHERE order_id IS NOT NULL
    UNION ALL SELECT 'order_reviews.order_id->shop_orders.order_id', order_id,
           order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) FROM order_reviews WHERE order_id IS NOT NULL
    UNION ALL SELECT 'shop_orders.customer_id->customers.customer_id', customer_id,
           customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) FROM shop_orders WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'order_items.product_id->products.product_id', product_id,
           product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) FROM order_items WHERE product_id IS NOT NULL
    UNION ALL SELECT 'order_items.seller_id->sellers.seller_id', seller_id,
           seller_id IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) FROM order_items WHERE seller_id IS NOT NULL
    UNION ALL SELECT 'shop_orders.order_id->order_items.order_id', order_id,
           order_id IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL) FROM shop_orders WHERE order_id IS NOT NULL
)
SELECT relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT ok) AS orphan_rows,
       count(DISTINCT CASE WHEN NOT ok THEN k END) AS orphan_keys
FROM rel GROUP BY 1
