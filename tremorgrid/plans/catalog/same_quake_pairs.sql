-- Every national and worldwide report at most 16 seconds and 100 km apart.
WITH reports AS {{comparable_quakes}}
SELECT a.record_id AS afad_id, b.record_id AS usgs_id,
       (epoch_us(b.tarih) - epoch_us(a.tarih)) / 1e6 AS seconds_apart,
       2 * 6371 * asin(sqrt(pow(sin(radians(b.enlem - a.enlem) / 2), 2)
           + cos(radians(a.enlem)) * cos(radians(b.enlem)) * pow(sin(radians(b.boylam - a.boylam) / 2), 2)
       )) AS km_apart,
       a.buyukluk AS afad_buyukluk, b.buyukluk AS usgs_buyukluk
FROM reports a
JOIN reports b ON b.tarih BETWEEN a.tarih - INTERVAL 16 SECONDS AND a.tarih + INTERVAL 16 SECONDS
WHERE a.kaynak = 'AFAD' AND b.kaynak = 'USGS' AND km_apart <= 100
