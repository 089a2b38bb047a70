-- The reports of the study period and region with a believable magnitude.
SELECT *
FROM {{finite_quakes}}
WHERE year(tarih) BETWEEN 1990 AND 2024 AND enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45
  AND buyukluk BETWEEN 4 AND 9.5
