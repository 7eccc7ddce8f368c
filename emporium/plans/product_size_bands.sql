-- Products, items and mean freight per shipping size and weight band.
WITH p AS (
    SELECT * EXCLUDE (pos, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY pos) AS rk
        FROM (SELECT product_id, CAST(product_weight_g AS FLOAT) AS wg, CAST(product_length_cm AS FLOAT) AS l,
                     CAST(product_height_cm AS FLOAT) AS h, CAST(product_width_cm AS FLOAT) AS wd,
                     row_number() OVER () AS pos FROM products))
    WHERE rk = 1
), banded AS (
    SELECT product_id,
           CASE WHEN l IS NULL OR h IS NULL OR wd IS NULL THEN 'unknown'
                WHEN CAST(l AS DOUBLE) * h * wd / 1000.0 >= 100 THEN 'bulky'
                WHEN CAST(l AS DOUBLE) * h * wd / 1000.0 >= 30 THEN 'large'
                WHEN CAST(l AS DOUBLE) * h * wd / 1000.0 >= 5 THEN 'medium' ELSE 'small' END AS size_band,
           CASE WHEN wg IS NULL THEN 'unknown' WHEN wg >= 10000 THEN '10kg+' WHEN wg >= 2000 THEN '2-10kg'
                WHEN wg >= 500 THEN '500g-2kg' ELSE '<500g' END AS weight_band
    FROM p
), i AS (
    SELECT product_id, count(*) AS n, sum(CAST(CAST(freight_value AS DECIMAL(20,2)) AS DOUBLE)) AS f
    FROM (SELECT DISTINCT * FROM order_items) WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT size_band, weight_band, count(*) AS products, CAST(coalesce(sum(n), 0) AS BIGINT) AS items,
       sum(f) / NULLIF(sum(n), 0) AS avg_freight
FROM banded LEFT JOIN i USING (product_id)
GROUP BY 1, 2
