-- The current reports that lie in the study period and region.
SELECT *
FROM {{current_quakes}}
WHERE year(tarih) BETWEEN 1990 AND 2024 AND enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45
