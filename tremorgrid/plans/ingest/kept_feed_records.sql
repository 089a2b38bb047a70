-- The records that belong in the catalogue.
SELECT *
FROM {{feed_records}}
WHERE year(tarih) BETWEEN 1990 AND 2024 AND enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45
  AND buyukluk >= 4 AND (feed = 'usgs' OR buyukluk <= 10)
