-- Mean stored coordinate and majority state per zip prefix.
WITH 
g AS (SELECT geolocation_zip_code_prefix, CAST(geolocation_lat AS FLOAT) AS lat, CAST(geolocation_lng AS FLOAT) AS lng,
             geolocation_state, row_number() OVER () AS pos FROM geolocation),
stored AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lat, lng ORDER BY pos) AS rk FROM g) WHERE rk = 1),
pts AS (SELECT * FROM stored WHERE CAST(lat AS DOUBLE) BETWEEN -34 AND 6 AND CAST(lng AS DOUBLE) BETWEEN -75 AND -33),
st AS (SELECT geolocation_zip_code_prefix, geolocation_state AS state FROM (
         SELECT geolocation_zip_code_prefix, geolocation_state,
                row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC, geolocation_state) AS r
         FROM pts GROUP BY 1, 2) WHERE r = 1)
SELECT p.geolocation_zip_code_prefix, count(*) AS points, avg(CAST(lat AS DOUBLE)) AS lat,
       avg(CAST(lng AS DOUBLE)) AS lng, any_value(st.state) AS state
FROM pts p JOIN st USING (geolocation_zip_code_prefix) GROUP BY 1
