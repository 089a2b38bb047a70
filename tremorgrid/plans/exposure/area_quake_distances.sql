-- The distance from every area in the region to every major earthquake, with what the area has at stake.
WITH cover AS (
    SELECT area_id, sum(polife_sayisi) AS policies, sum(polife_sayisi::HUGEINT * ort_tazminat_tl) AS claims
    FROM (SELECT DISTINCT * FROM insurance)
    GROUP BY area_id
),
areas AS (
    SELECT *
    FROM population
    LEFT JOIN cover USING (area_id)
    WHERE isfinite(enlem + boylam) AND enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45
)
SELECT area_id, nufus_2023, policies, claims, record_id, tarih, buyukluk,
       2 * 6371 * asin(sqrt(pow(sin(radians(b.enlem - a.enlem) / 2), 2)
           + cos(radians(a.enlem)) * cos(radians(b.enlem)) * pow(sin(radians(b.boylam - a.boylam) / 2), 2)
       )) AS distance_km
FROM areas a, {{studied_quakes}} b
WHERE buyukluk >= 6
