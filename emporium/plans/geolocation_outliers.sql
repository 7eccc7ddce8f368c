-- Geolocation rows outside the country bounding box.
SELECT * FROM geolocation
WHERE NOT (geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -75 AND -33)
