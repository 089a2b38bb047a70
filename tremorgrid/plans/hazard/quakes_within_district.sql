-- Each located report with the districts that contain it.
SELECT record_id, coalesce(d.district_id, -1) AS district_id, il, ilce,
       (count(d.district_id) OVER (PARTITION BY record_id))::INT AS matches
FROM quakes
LEFT JOIN (SELECT * FROM {{district_distances}} JOIN {{district_polygons}} USING (district_id) WHERE inside) d
    USING (record_id)
WHERE isfinite(boylam) AND isfinite(enlem)
