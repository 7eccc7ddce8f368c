-- Daily orders and revenue with trailing seven-day averages.
WITH latest AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS rk
        FROM (SELECT *, row_number() OVER () AS pos FROM shop_orders))
    WHERE rk = 1
),
items AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
           CAST(price AS DECIMAL(20,2)) AS price, CAST(freight_value AS DECIMAL(20,2)) AS freight_value
    FROM (SELECT DISTINCT * FROM order_items)
),
daily AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS day, count(*) AS orders,
                 CAST(coalesce(sum(v), 0) AS DECIMAL(20,2)) AS revenue
          FROM latest o LEFT JOIN (SELECT order_id, sum(price) v FROM items GROUP BY 1) i ON o.order_id = i.order_id
          GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
f AS (SELECT c.day, coalesce(d.orders, 0) AS orders, CAST(coalesce(d.revenue, 0) AS DECIMAL(20,2)) AS revenue
      FROM cal c LEFT JOIN daily d USING (day))
SELECT day, CAST(orders AS BIGINT) AS orders, revenue,
       CAST(sum(orders) OVER w AS DOUBLE) / 7 AS orders_7d_avg,
       CAST(sum(revenue) OVER w AS DOUBLE) / 7 AS revenue_7d_avg
FROM f WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
