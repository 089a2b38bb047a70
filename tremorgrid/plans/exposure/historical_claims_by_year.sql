-- What the areas hit in each year could claim today.
WITH hits AS (
    SELECT DISTINCT year(tarih) AS yil, area_id, claims FROM {{area_quake_distances}} WHERE distance_km <= 25
),
years AS (
    SELECT calendar.yil, count(area_id) AS areas_hit, coalesce(sum(claims), 0)::DOUBLE AS potential_claims
    FROM (SELECT range::INT AS yil FROM range(1990, 2025)) calendar
    LEFT JOIN hits USING (yil)
    GROUP BY calendar.yil
)
SELECT *, count(*) OVER (ORDER BY potential_claims DESC) / 35 AS exceedance,
       avg(potential_claims) OVER () AS mean_annual_claims
FROM years
