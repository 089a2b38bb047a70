-- Each national report of magnitude 5 or more with the worldwide reports that confirm it within an hour.
WITH reports AS (
    SELECT * FROM {{finite_quakes}} WHERE tarih IS NOT NULL AND enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45
),
confirming AS (
    SELECT a.record_id, b.record_id AS other_id, b.received_at AS other_received
    FROM reports a
    JOIN reports b ON b.tarih BETWEEN a.tarih - INTERVAL 16 SECONDS AND a.tarih + INTERVAL 16 SECONDS
    WHERE b.kaynak = 'USGS' AND abs(epoch_us(b.received_at) - epoch_us(a.received_at)) <= 3600e6
      AND 2 * 6371 * asin(sqrt(pow(sin(radians(b.enlem - a.enlem) / 2), 2)
          + cos(radians(a.enlem)) * cos(radians(b.enlem)) * pow(sin(radians(b.boylam - a.boylam) / 2), 2))) <= 100
)
SELECT record_id, count(other_id) AS confirmations, first(other_id ORDER BY other_received, other_id) AS usgs_id,
       min(other_received) AS confirmed_at
FROM reports
LEFT JOIN confirming USING (record_id)
WHERE kaynak = 'AFAD' AND buyukluk BETWEEN 5 AND 9.5
GROUP BY record_id
