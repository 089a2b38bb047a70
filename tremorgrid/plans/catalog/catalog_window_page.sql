-- One page of each service's reports, newest first.
SELECT kaynak, (row_number() OVER (PARTITION BY kaynak ORDER BY tarih DESC, record_id))::INT AS row_no,
       record_id, tarih, buyukluk, enlem, boylam
FROM {{finite_quakes}}
WHERE year(tarih) BETWEEN 1990 AND 2024 AND enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45 AND buyukluk >= 4
  AND (kaynak = 'USGS' OR kaynak = 'AFAD' AND buyukluk <= 10)
QUALIFY if(kaynak = 'AFAD', row_no BETWEEN 2 AND 10001, row_no <= 20000)
