-- Rows a keyed load of geolocation stores into an empty table: the first row per
-- non-null key in file order, and every row with a null key part.
WITH typed AS (
    SELECT geolocation_zip_code_prefix, CAST(geolocation_lat AS FLOAT) AS geolocation_lat, CAST(geolocation_lng AS FLOAT) AS geolocation_lng, geolocation_city, geolocation_state, row_number() OVER () AS pos FROM geolocation
)
SELECT * EXCLUDE (pos, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY geolocation_lat, geolocation_lng ORDER BY pos) AS rk FROM typed)
WHERE rk = 1 OR geolocation_lat IS NULL OR geolocation_lng IS NULL
