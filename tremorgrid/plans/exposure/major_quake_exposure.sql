-- What lies within 25 km of each major earthquake.
SELECT record_id, q.buyukluk, count(area_id) AS areas, coalesce(sum(nufus_2023), 0)::BIGINT AS people,
       coalesce(sum(policies), 0)::BIGINT AS policies, coalesce(sum(claims), 0)::DOUBLE AS potential_claims
FROM {{studied_quakes}} q
LEFT JOIN (SELECT * FROM {{area_quake_distances}} WHERE distance_km <= 25) USING (record_id)
WHERE q.buyukluk >= 6
GROUP BY record_id, q.buyukluk
