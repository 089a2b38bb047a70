-- Each area's nearest major earthquake.
WITH tied AS (
    SELECT * FROM {{area_quake_distances}} QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY area_id) + 1e-9
)
SELECT area_id, record_id, tarih, buyukluk, distance_km
FROM population
LEFT JOIN tied USING (area_id)
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY record_id) = 1
