-- Each studied report with its sequence, found by passing the smallest id along the links until nothing changes.
WITH RECURSIVE reports AS {{studied_quakes}},
links AS (
    SELECT a.record_id AS origin, b.record_id AS target
    FROM reports a
    JOIN reports b ON b.tarih BETWEEN a.tarih - INTERVAL 6 HOURS AND a.tarih + INTERVAL 6 HOURS
    WHERE 2 * 6371 * asin(sqrt(pow(sin(radians(b.enlem - a.enlem) / 2), 2)
          + cos(radians(a.enlem)) * cos(radians(b.enlem)) * pow(sin(radians(b.boylam - a.boylam) / 2), 2))) <= 10
),
reached (record_id, seen) AS (
    SELECT record_id, record_id FROM reports
    UNION
    SELECT target, min(seen) FROM reached JOIN links ON origin = record_id WHERE seen < target GROUP BY target
)
SELECT record_id, sequence_id, count(*) OVER members AS sequence_size,
       min(tarih) OVER members AS first_tarih, max(tarih) OVER members AS last_tarih,
       row_number() OVER (members ORDER BY buyukluk DESC, tarih, record_id) = 1 AS strongest
FROM reports
JOIN (SELECT record_id, min(seen) AS sequence_id FROM reached GROUP BY record_id) USING (record_id)
WINDOW members AS (PARTITION BY sequence_id)
