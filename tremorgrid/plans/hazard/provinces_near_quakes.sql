-- The provinces within half a degree of each report of magnitude 5 or more.
SELECT record_id, il_adi, min(if(inside OR border <= 1e-9, 0, border)) AS distance_deg,
       (count(*) OVER (PARTITION BY record_id))::INT AS provinces_reached
FROM {{province_distances}}
JOIN {{finite_quakes}} USING (record_id)
WHERE buyukluk >= 5
GROUP BY record_id, il_adi
HAVING distance_deg <= 0.500000001
