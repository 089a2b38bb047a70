-- The intensity of every earthquake, counted once, at every area in the region.
WITH areas AS (
    FROM population WHERE enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45 AND isfinite(enlem + boylam)
), earthquakes AS MATERIALIZED (
    SELECT record_id, q.buyukluk, q.enlem, q.boylam, greatest(coalesce(derinlik_km, 10), 1) AS depth
    FROM {{source_priority_catalog}} q JOIN {{finite_quakes}} USING (record_id)
), felt AS MATERIALIZED (
    SELECT area_id, record_id,
           2 * 6371 * asin(sqrt(pow(sin(radians(q.enlem - a.enlem) / 2), 2)
               + cos(radians(q.enlem)) * cos(radians(a.enlem)) * pow(sin(radians(q.boylam - a.boylam) / 2), 2))) AS km,
           1.5 * buyukluk - 3.5 * log10(sqrt(km * km + depth * depth)) + 3 AS intensity
    FROM earthquakes q, areas a
    WHERE buyukluk BETWEEN 4 AND 9.5 AND intensity >= 5.9
), counts AS (
    SELECT area_id, count(*) FILTER (intensity >= 6 - 1e-9) AS shaken_6,
           count(*) FILTER (intensity >= 7 - 1e-9) AS shaken_7, count(*) FILTER (intensity >= 8 - 1e-9) AS shaken_8,
           if(shaken_6 > 0, max(intensity), NULL) AS max_intensity
    FROM areas LEFT JOIN felt USING (area_id)
    GROUP BY area_id
), strongest AS (
    SELECT area_id, min(record_id) AS record_id
    FROM counts JOIN felt USING (area_id)
    WHERE intensity >= max_intensity - 1e-9
    GROUP BY area_id
)
SELECT area_id, shaken_6, shaken_7, shaken_8, max_intensity, record_id
FROM population LEFT JOIN counts USING (area_id) LEFT JOIN strongest USING (area_id)
