-- Each studied report with the strongest stronger report whose window holds it.
WITH reports AS (
    SELECT *, epoch_us(tarih) AS opens,
           pow(10, if(buyukluk >= 6.5, 0.032 * buyukluk + 2.7389, 0.5409 * buyukluk - 0.547)) AS days,
           opens + floor(days * 86400e6)::BIGINT AS closes
    FROM {{studied_quakes}}
),
links AS (
    SELECT a.record_id, arg_min(b.record_id, (-b.buyukluk, b.tarih, b.record_id)) AS mainshock_id
    FROM reports a
    JOIN reports b ON a.opens BETWEEN b.opens AND b.closes
    WHERE b.buyukluk > a.buyukluk
      AND 2 * 6371 * asin(sqrt(pow(sin(radians(b.enlem - a.enlem) / 2), 2)
          + cos(radians(a.enlem)) * cos(radians(b.enlem)) * pow(sin(radians(b.boylam - a.boylam) / 2), 2)))
          <= pow(10, 0.1238 * b.buyukluk + 0.983)
    GROUP BY a.record_id
)
SELECT record_id, mainshock_id IS NULL AS independent, mainshock_id
FROM reports
LEFT JOIN links USING (record_id)
