-- Connected groups of persons and sellers linked by delivered purchases,
-- found by iterating min-label propagation to a fixed point.
WITH RECURSIVE latest AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1
), edges AS (
    SELECT DISTINCT 'p:' || c.customer_unique_id AS a, 's:' || i.seller_id AS b
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN latest o ON i.order_id = o.order_id AND o.order_status = 'delivered'
    JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) c ON o.customer_id = c.customer_id
    WHERE i.seller_id IS NOT NULL
), und AS (
    SELECT a, b FROM edges UNION SELECT b, a FROM edges
), walk(node, label) AS (
    SELECT a, a FROM und
    UNION
    SELECT u.b, w.label FROM walk w JOIN und u ON u.a = w.node
), comp AS (
    SELECT node, min(label) AS component FROM walk GROUP BY 1
)
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
